SELECT c.payment_id, c.student_id, c.cycle_number, c.cycle_start,
    p.cycle_end_exclusive AS previous_cycle_end
FROM int_payment_cycles c
LEFT JOIN int_payment_cycles p
    ON p.student_id IS NOT DISTINCT FROM c.student_id AND p.cycle_number = c.cycle_number - 1
