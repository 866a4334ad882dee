-- with restated: earned_amounts as_of=2026-04-30 raw_payments=upsert_payments raw_lessons=upsert_lessons
SELECT * FROM (
    SELECT DATE '$as_of' AS run_date, payment_id, entry_type, effective_date, amount_usd,
        false AS is_adjustment
    FROM earned_amounts
    UNION ALL
    SELECT DATE '2026-04-30', payment_id, entry_type, effective_date,
        ifnull(later.amount_usd, 0) - ifnull(earlier.amount_usd, 0), effective_date <= DATE '$as_of'
    FROM restated later
    FULL JOIN earned_amounts earlier USING (payment_id, entry_type, effective_date)
)
WHERE amount_usd <> 0
