SELECT payment_id, day_in_cycle, snapshot_date, is_current_snapshot FROM daily_positions
