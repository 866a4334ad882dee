SELECT *, CAST(sum(commission_revenue_usd + actual_breakage_usd) OVER (ORDER BY revenue_month)
    AS DECIMAL(38, 5)) AS revenue_to_date_usd
FROM (
    SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS revenue_month,
        ifnull(sum(d.paid_usd) FILTER (day_in_cycle = 0), 0) AS paid_usd,
        ifnull(sum(earned), 0) AS commission_revenue_usd,
        ifnull(sum(d.actual_breakage_usd) FILTER (day_in_cycle = $cycle_days), 0)
            AS actual_breakage_usd
    FROM (
        SELECT *, commission_revenue_usd - lag(commission_revenue_usd, 1, 0)
            OVER (PARTITION BY payment_id ORDER BY day_in_cycle) AS earned
        FROM daily_positions
        WHERE snapshot_date IS NOT NULL
    ) d
    GROUP BY ALL
)
