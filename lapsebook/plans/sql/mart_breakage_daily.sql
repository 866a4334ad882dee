SELECT payment_id, student_id, snapshot_date, day_in_cycle, plan_hours, is_renewal, is_closed,
    hours_booked_to_date, commission_revenue_usd, method_used, estimated_breakage_linear_usd,
    estimated_breakage_segment_usd, actual_breakage_usd, breakage_usd, payment_snapshot_key,
    country_code, acquisition_channel, is_current_snapshot
FROM daily_positions
