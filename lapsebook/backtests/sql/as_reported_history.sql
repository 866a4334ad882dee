-- with reported: estimates days=days_without_hindsight
SELECT payment_id, snapshot_date, day_in_cycle, day_in_cycle = $cycle_days AS is_closed,
    hours_booked_to_date, n_closed_cycles, method_used, estimated_breakage_linear_usd,
    estimated_breakage_segment_usd,
    if(is_closed, CAST(actual_breakage_usd AS DOUBLE), chosen_estimate_usd) AS breakage_usd
FROM reported
