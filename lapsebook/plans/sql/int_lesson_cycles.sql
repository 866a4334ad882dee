SELECT l.lesson_id, l.student_id, l.booked_at, CAST(l.booked_at AS DATE) AS booked_date,
    l.hours_booked, p.payment_id
FROM stg_lessons l
LEFT JOIN stg_payments p ON p.student_id = l.student_id
    AND p.payment_at <= l.booked_at AND p.payment_at > l.booked_at - to_days($cycle_days)
