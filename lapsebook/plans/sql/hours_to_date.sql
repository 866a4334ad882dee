SELECT payment_id, day_in_cycle, snapshot_date, hours_booked_to_date FROM int_cycle_daily_progress
