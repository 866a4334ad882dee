-- with reported: estimates days=days_without_hindsight
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month, method, day_in_cycle,
    count(*) AS n_payments, favg(abs(estimate - actual_breakage_usd)) AS mae_usd,
    favg(estimate - actual_breakage_usd) AS bias_usd
FROM (
    SELECT *, unnest(['linear', 'segment', 'chosen']) AS method,
        unnest([estimated_breakage_linear_usd, estimated_breakage_segment_usd, chosen_estimate_usd])
            AS estimate
    FROM reported
)
WHERE day_in_cycle < $cycle_days AND actual_breakage_usd IS NOT NULL
GROUP BY ALL
