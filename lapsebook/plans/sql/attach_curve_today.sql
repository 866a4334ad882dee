SELECT payment_id, day_in_cycle, plan_hours, is_renewal, n_closed_cycles, pct_booked_today
FROM daily_positions
