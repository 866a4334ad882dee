SELECT payment_id, day_in_cycle, plan_hours, price_per_hour_usd, hours_booked_to_date,
    pct_booked_today, pct_booked_final, estimated_breakage_segment_usd
FROM daily_positions
