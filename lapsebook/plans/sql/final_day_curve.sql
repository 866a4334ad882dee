SELECT plan_hours, is_renewal, arg_max(avg_pct_booked, day_in_cycle) AS pct_booked_final
FROM int_segment_burn_curves
GROUP BY ALL
