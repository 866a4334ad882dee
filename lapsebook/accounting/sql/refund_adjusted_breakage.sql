-- with refund_times: read_times table=raw_refunds column=refund_ts
-- with refund_amounts: read_numbers table=raw_refunds column=amount_usd scale=2
WITH applied AS (
    SELECT r.payment_id, TRY_CAST(a.value AS DECIMAL(10, 2)) AS amount,
        translate(trim(r.refund_type, ' '), 'CHARGEBK', 'chargebk') = 'chargeback' AS is_chargeback
    FROM (SELECT DISTINCT * FROM raw_refunds) r
    JOIN refund_times t ON t.text = r.refund_ts
    JOIN refund_amounts a ON a.text = r.amount_usd
    WHERE CAST(t.value AS DATE) <= DATE '$as_of' AND amount IS NOT NULL
),
summed AS (
    SELECT payment_id, student_id, is_closed, paid_usd, breakage_usd, count(amount) AS n_refunds,
        ifnull(sum(amount) FILTER (is_chargeback IS NOT TRUE), 0) AS refund_usd,
        ifnull(sum(amount) FILTER (is_chargeback), 0) AS chargeback_usd
    FROM current_breakage
    LEFT JOIN applied USING (payment_id)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN breakage_usd >= 0 AND refund_usd + chargeback_usd >= 0
        THEN least(breakage_usd, refund_usd + chargeback_usd) ELSE 0 END AS breakage_reversed_usd,
    breakage_usd - breakage_reversed_usd AS net_breakage_usd,
    refund_usd + chargeback_usd - breakage_reversed_usd AS unabsorbed_usd
FROM summed
