SELECT payment_id, cycle_end_exclusive, is_closed FROM int_payment_cycles
