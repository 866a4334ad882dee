-- with payment_times: read_times table=$raw_payments column=payment_ts
-- with plan_sizes: read_numbers table=$raw_payments column=hours scale=0
-- with hourly_prices: read_numbers table=$raw_payments column=price_per_hour_usd scale=2
SELECT r.payment_id, r.student_id, t.value AS payment_at,
    TRY_CAST(h.value AS SMALLINT) AS plan_hours,
    TRY_CAST(p.value AS DECIMAL(10, 2)) AS price_per_hour_usd
FROM $raw_payments r
LEFT JOIN payment_times t ON t.text = r.payment_ts
LEFT JOIN plan_sizes h ON h.text = r.hours
LEFT JOIN hourly_prices p ON p.text = r.price_per_hour_usd
