SELECT payment_id, day_in_cycle, method_used, estimated_breakage_linear_usd,
    estimated_breakage_segment_usd, actual_breakage_usd, breakage_usd
FROM daily_positions
