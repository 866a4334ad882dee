WITH settled AS (
    SELECT *, CAST(date_trunc('month', close_date) AS DATE) AS close_month,
        CAST(close_month + INTERVAL 1 MONTH AS DATE) AS next_month,
        CAST(actual_breakage_usd AS DOUBLE) AS actual
    FROM current_breakage
    WHERE actual_breakage_usd IS NOT NULL
),
compared AS (
    SELECT close_month, actual,
        paid_usd * (SELECT fsum(e.actual) / nullif(sum(e.paid_usd), 0) FROM settled e
            WHERE e.next_month = s.close_month) AS at_overall_rate,
        paid_usd * (SELECT fsum(e.actual) / nullif(sum(e.paid_usd), 0) FROM settled e
            WHERE e.next_month = s.close_month
                AND e.plan_hours = s.plan_hours AND e.is_renewal = s.is_renewal) AS at_own_rate
    FROM settled s
),
months AS (
    SELECT CAST(m AS DATE) AS close_month,
        (SELECT ifnull(fsum(actual), 0) FROM settled WHERE next_month = m) AS previous
    FROM (
        SELECT unnest(generate_series(min(close_month), DATE '$as_of', INTERVAL 1 MONTH)) AS m
        FROM settled
    )
)
SELECT close_month, previous AS previous_breakage_usd,
    fsum(coalesce(at_overall_rate, actual, 0)) - previous AS volume_effect_usd,
    fsum(ifnull(at_own_rate - at_overall_rate, 0)) AS mix_effect_usd,
    fsum(ifnull(actual, 0)) - previous - volume_effect_usd - mix_effect_usd AS usage_effect_usd,
    fsum(ifnull(actual, 0)) AS breakage_usd,
    last_day(close_month) > DATE '$as_of' AS is_partial
FROM months
LEFT JOIN compared USING (close_month)
GROUP BY 1, 2
