SELECT lesson_id, student_id, booked_at, hours_booked,
    CASE WHEN student_id IS NULL THEN 'no_student'
        WHEN booked_at IS NULL THEN 'no_time'
        WHEN last_start IS NULL THEN 'never_paid'
        WHEN previous IS NULL THEN 'before_first_cycle'
        WHEN last_start > booked_at THEN 'between_cycles'
        ELSE 'after_last_cycle' END AS reason,
    previous.id AS previous_payment_id,
    booked_date - CAST(previous.ended AS DATE) AS days_after_close
FROM (
    SELECT l.*,
        (SELECT max(cycle_start) FROM int_payment_cycles c WHERE c.student_id = l.student_id)
            AS last_start,
        (SELECT max({'ended': cycle_end_exclusive, 'id': c.payment_id}) FROM int_payment_cycles c
            WHERE c.student_id = l.student_id AND c.cycle_start <= l.booked_at) AS previous
    FROM int_lesson_cycles l
    WHERE l.payment_id IS NULL
)
