SELECT payment_id, student_id, payment_at, lag(payment_id) OVER charges AS earlier_payment_id,
    epoch_us(payment_at) - epoch_us(lag(payment_at) OVER charges) AS apart_us,
    CAST(plan_hours * price_per_hour_usd AS DECIMAL(38, 2)) AS paid_usd
FROM stg_payments
WHERE COLUMNS(*) IS NOT NULL
WINDOW charges AS (
    PARTITION BY student_id, plan_hours, price_per_hour_usd ORDER BY payment_at, payment_id)
QUALIFY to_microseconds(apart_us) <= INTERVAL 24 HOURS
