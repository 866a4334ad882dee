SELECT plan_hours, is_renewal, start_month, max(n) AS n_closed_cycles,
    arg_max(share, day_in_cycle) AS final_pct_booked,
    arg_max(share - avg_pct_booked, day_in_cycle) AS final_gap,
    max(abs(share - avg_pct_booked)) AS max_abs_gap
FROM (
    SELECT plan_hours, is_renewal, day_in_cycle,
        CAST(date_trunc('month', cycle_start) AS DATE) AS start_month, count(*) AS n,
        favg(CAST(hours_booked_to_date AS DOUBLE) / plan_hours) AS share
    FROM int_cycle_daily_progress
    WHERE is_closed AND plan_hours > 0
    GROUP BY ALL
)
JOIN int_segment_burn_curves USING (plan_hours, is_renewal, day_in_cycle)
GROUP BY ALL
