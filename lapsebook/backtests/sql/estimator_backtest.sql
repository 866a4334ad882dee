SELECT method, day_in_cycle, count(*) AS n_payments,
    favg(abs(estimate - actual_breakage_usd)) AS mae_usd,
    favg(estimate - actual_breakage_usd) AS bias_usd
FROM (
    SELECT *, unnest(['linear', 'segment']) AS method,
        unnest([estimated_breakage_linear_usd, estimated_breakage_segment_usd]) AS estimate
    FROM mart_breakage_daily
)
WHERE actual_breakage_usd IS NOT NULL
GROUP BY ALL
