WITH RECURSIVE queued AS (
    SELECT payment_id, student_id, cycle_number, cycle_start, cycle_start AS effective_start
    FROM int_payment_cycles
    WHERE student_id IS NOT NULL AND cycle_start IS NOT NULL AND cycle_number = 1
    UNION ALL
    SELECT c.payment_id, c.student_id, c.cycle_number, c.cycle_start,
        greatest(c.cycle_start, q.effective_start + to_days($cycle_days))
    FROM queued q
    JOIN int_payment_cycles c ON c.student_id = q.student_id AND c.cycle_number = q.cycle_number + 1
    WHERE c.cycle_start IS NOT NULL
)
SELECT payment_id, student_id, effective_start,
    effective_start + to_days($cycle_days) AS effective_end,
    epoch_us(effective_start) - epoch_us(cycle_start) AS shift_us,
    CAST(ifnull((
        SELECT sum(hours_booked) FROM stg_lessons l
        WHERE l.student_id = q.student_id AND l.booked_at >= q.effective_start
            AND l.booked_at < q.effective_start + to_days($cycle_days)
    ), 0) AS DECIMAL(38, 2)) AS total_hours_booked
FROM queued q
