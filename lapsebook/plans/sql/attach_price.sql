SELECT payment_id, day_in_cycle, student_id, price_per_hour_usd FROM daily_positions
