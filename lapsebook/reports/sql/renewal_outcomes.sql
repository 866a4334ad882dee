-- The payments whose week of grace after the close has passed, and whether they were renewed.
SELECT c.*, ifnull(n.cycle_start_date <= c.close_date + 7, false) AS is_renewed,
    n.plan_hours AS next_plan_hours
FROM current_breakage c
LEFT JOIN int_payment_cycles n
    ON n.student_id = c.student_id AND n.cycle_number = c.cycle_number + 1
WHERE c.student_id IS NOT NULL AND c.plan_hours > 0 AND c.close_date <= DATE '$as_of' - 7
