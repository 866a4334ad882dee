SELECT payment_id, day_in_cycle, snapshot_date, payment_snapshot_key FROM int_cycle_daily_progress
