SELECT payment_id, day_in_cycle, n_closed_cycles, pct_booked_today, pct_booked_final, method_used,
    estimated_breakage_linear_usd, estimated_breakage_segment_usd
FROM daily_positions
