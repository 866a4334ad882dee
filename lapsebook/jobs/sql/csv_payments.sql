SELECT first_id AS payment_id, second_id AS student_id, f[3] AS payment_ts, f[4] AS hours,
    f[5] AS price_per_hour_usd
FROM exported_records
WHERE source_name = 'raw_payments'
