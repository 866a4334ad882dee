-- The raw bookings under ids that tell even identical rows apart.
SELECT row_number() OVER (ORDER BY r.lesson_id, student_id, booking_ts, hours_booked) AS lesson_id,
    r.lesson_id AS own_id, student_id, booking_ts, hours_booked
FROM raw_lessons r
