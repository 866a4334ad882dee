-- Every staged booking with the number of cycles that hold it.
SELECT l.*, (
    SELECT count(*) FROM int_payment_cycles c
    WHERE c.student_id = l.student_id
        AND c.cycle_start <= l.booked_at AND l.booked_at < c.cycle_end_exclusive
) AS n_cycles
FROM stg_lessons l
