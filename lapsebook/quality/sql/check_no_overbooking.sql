SELECT payment_id, total_hours_booked, plan_hours
FROM hours_per_payment
JOIN stg_payments USING (payment_id)
WHERE total_hours_booked > plan_hours
