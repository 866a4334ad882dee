SELECT plan_hours, is_renewal, day_in_cycle, count(*) AS n_closed_cycles,
    favg(CAST(hours_booked_to_date AS DOUBLE) / nullif(plan_hours, 0)) AS avg_pct_booked,
    format('{}|{}|{}', plan_hours, is_renewal, day_in_cycle) AS segment_day_key
FROM int_cycle_daily_progress
WHERE is_closed AND cycle_start >= DATE '$curves_from'
GROUP BY 1, 2, 3
