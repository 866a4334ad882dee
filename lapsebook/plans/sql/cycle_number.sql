SELECT payment_id, student_id, cycle_start, cycle_number, is_renewal FROM int_payment_cycles
