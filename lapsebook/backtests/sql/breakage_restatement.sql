-- with month_end: current_breakage as_of=2026-03-31
SELECT payment_id,
    CASE WHEN b.payment_id IS NULL THEN 'new' WHEN a.is_closed THEN 'settled'
        ELSE 'reestimated' END AS movement,
    b.breakage_usd AS breakage_before_usd, a.breakage_usd AS breakage_after_usd,
    ifnull(a.breakage_usd, 0) - ifnull(b.breakage_usd, 0) AS change_usd
FROM current_breakage a
LEFT JOIN month_end b USING (payment_id)
WHERE a.cycle_start_date IS NOT NULL AND b.is_closed IS NOT true
