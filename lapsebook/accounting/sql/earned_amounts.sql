SELECT payment_id, snapshot_date AS effective_date,
    unnest(['payment', 'commission', 'breakage']) AS entry_type,
    unnest(CAST([paid, growth, settled] AS DECIMAL(38, 5)[])) AS amount_usd
FROM (
    SELECT payment_id, snapshot_date, if(day_in_cycle = 0, paid_usd, 0) AS paid,
        commission_revenue_usd - lag(commission_revenue_usd, 1, 0)
            OVER (PARTITION BY payment_id ORDER BY day_in_cycle) AS growth,
        if(day_in_cycle = $cycle_days, actual_breakage_usd, 0) AS settled
    FROM (
        SELECT * REPLACE (CAST(paid_usd AS DECIMAL(38, 5)) AS paid_usd,
            CAST(actual_breakage_usd AS DECIMAL(38, 5)) AS actual_breakage_usd)
        FROM daily_positions
    )
    WHERE snapshot_date IS NOT NULL
)
