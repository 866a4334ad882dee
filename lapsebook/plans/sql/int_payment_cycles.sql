SELECT payment_id, student_id, plan_hours, price_per_hour_usd,
    payment_at AS cycle_start,
    CAST(payment_at AS DATE) AS cycle_start_date,
    payment_at + to_days($cycle_days) AS cycle_end_exclusive,
    count(*) OVER so_far AS cycle_number,
    count(*) OVER so_far <> 1 AS is_renewal,
    DATE '$as_of' - CAST(payment_at AS DATE) >= $cycle_days AS is_closed
FROM stg_payments
WINDOW so_far AS (PARTITION BY student_id ORDER BY payment_at NULLS LAST, payment_id)
