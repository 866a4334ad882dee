SELECT payment_id, student_id, payment_at, plan_hours, price_per_hour_usd
FROM stg_payments
WHERE plan_hours <= 0
