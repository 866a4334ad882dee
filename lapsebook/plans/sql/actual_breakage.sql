SELECT payment_id, day_in_cycle, plan_hours, price_per_hour_usd, hours_booked_to_date, is_closed,
    actual_breakage_usd
FROM daily_positions
