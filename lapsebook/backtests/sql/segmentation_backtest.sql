-- with scored: estimates days=days_under_schemes
SELECT scheme, day_in_cycle, count(*) AS n_payments,
    count(*) FILTER (method_used = 'linear') AS n_linear,
    favg(abs(chosen_estimate_usd - actual_breakage_usd)) AS mae_usd,
    favg(chosen_estimate_usd - actual_breakage_usd) AS bias_usd
FROM scored
GROUP BY ALL
