SELECT payment_id, day_in_cycle, n_closed_cycles, method_used FROM daily_positions
