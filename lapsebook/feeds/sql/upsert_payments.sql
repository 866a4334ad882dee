-- with merged_payments: merged_source source=raw_payments feed=payment_feed key=payment_id
SELECT * FROM merged_payments
