SELECT payment_id, day_in_cycle, plan_hours, price_per_hour_usd, hours_booked_to_date,
    estimated_breakage_linear_usd
FROM daily_positions
