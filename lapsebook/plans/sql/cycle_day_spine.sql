SELECT payment_id, day_in_cycle, cycle_start_date, snapshot_date FROM daily_positions
