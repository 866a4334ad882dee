SELECT plan_hours, is_renewal, day_in_cycle, count(*) AS n_closed_cycles,
    count(*) FILTER (pct_booked <= 0) / count(*) AS idle_share,
    count(*) FILTER (pct_booked >= 1) / count(*) AS full_share,
    quantile_cont(pct_booked, 0.1) AS p10, quantile_cont(pct_booked, 0.5) AS p50,
    quantile_cont(pct_booked, 0.9) AS p90
FROM closed_pct_booked
WHERE plan_hours > 0
GROUP BY ALL
