SELECT *, row_number() OVER ranking AS student_rank,
    CAST(sum(actual_breakage_usd) OVER ranking AS DOUBLE)
        / nullif(sum(actual_breakage_usd) OVER (), 0) AS cumulative_share
FROM (
    SELECT student_id, count(*) AS n_payments, sum(c.paid_usd) AS paid_usd,
        sum(c.commission_revenue_usd) AS commission_revenue_usd,
        sum(c.actual_breakage_usd) AS actual_breakage_usd
    FROM current_breakage c
    WHERE student_id IS NOT NULL AND c.actual_breakage_usd IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY actual_breakage_usd DESC, student_id)
