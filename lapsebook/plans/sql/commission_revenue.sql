SELECT payment_id, day_in_cycle, hours_booked_to_date, price_per_hour_usd, commission_revenue_usd
FROM daily_positions
