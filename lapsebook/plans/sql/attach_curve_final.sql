SELECT payment_id, day_in_cycle, plan_hours, is_renewal, pct_booked_final FROM daily_positions
