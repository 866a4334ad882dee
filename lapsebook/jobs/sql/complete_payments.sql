-- with all_payments: stg_payments raw_payments=raw_payments
SELECT * FROM raw_payments
WHERE payment_id IN (SELECT payment_id FROM all_payments WHERE COLUMNS(*) IS NOT NULL)
