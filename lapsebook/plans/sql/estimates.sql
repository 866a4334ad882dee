-- Both estimates for rows that already carry their hours, price and curve values.
SELECT *,
    if(n_closed_cycles >= 20, 'segment', 'linear') AS method_used,
    plan_hours - CAST(hours_booked_to_date AS DOUBLE) / (day_in_cycle + 1) * $cycle_days
        AS left_at_own_pace,
    plan_hours - CAST(hours_booked_to_date AS DOUBLE)
        - if(pct_booked_final > pct_booked_today, pct_booked_final - pct_booked_today, 0)
        * plan_hours AS left_on_curve,
    if(left_at_own_pace < 0, 0, left_at_own_pace) * price_per_hour_usd
        AS estimated_breakage_linear_usd,
    if(left_on_curve < 0, 0, left_on_curve) * price_per_hour_usd
        AS estimated_breakage_segment_usd,
    if(n_closed_cycles >= 20, estimated_breakage_segment_usd, estimated_breakage_linear_usd)
        AS chosen_estimate_usd
FROM $days
