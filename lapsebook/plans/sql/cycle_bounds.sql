SELECT payment_id, cycle_start, cycle_start_date, cycle_end_exclusive FROM int_payment_cycles
