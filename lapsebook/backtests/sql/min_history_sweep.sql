-- with reported: estimates days=days_without_hindsight
SELECT min_closed_cycles, count(error) AS n_rows, count(*) FILTER (trusted) AS n_segment_rows,
    favg(abs(error)) AS mae_usd, favg(error) AS bias_usd
FROM (
    SELECT min_closed_cycles, n_closed_cycles >= min_closed_cycles AS trusted,
        if(trusted, estimated_breakage_segment_usd, estimated_breakage_linear_usd)
            - actual_breakage_usd AS error
    FROM (SELECT unnest([1, 5, 10, 20, 50, 100, 500]) AS min_closed_cycles)
    LEFT JOIN reported ON day_in_cycle < $cycle_days AND actual_breakage_usd IS NOT NULL
)
GROUP BY ALL
