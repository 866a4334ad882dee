-- with restated: current_breakage raw_payments=upsert_payments raw_lessons=upsert_lessons
SELECT payment_id, b.actual_breakage_usd AS actual_before_usd,
    a.actual_breakage_usd AS actual_after_usd,
    CAST(ifnull(actual_after_usd, 0) - ifnull(actual_before_usd, 0) AS DECIMAL(38, 4))
        AS adjustment_usd
FROM current_breakage b
FULL JOIN restated a USING (payment_id)
WHERE a.actual_breakage_usd IS DISTINCT FROM b.actual_breakage_usd
