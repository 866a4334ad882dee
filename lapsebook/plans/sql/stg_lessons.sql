-- with booking_times: read_times table=$raw_lessons column=booking_ts
-- with lesson_lengths: read_numbers table=$raw_lessons column=hours_booked scale=2
SELECT r.lesson_id, r.student_id, t.value AS booked_at,
    TRY_CAST(h.value AS DECIMAL(10, 2)) AS hours_booked
FROM $raw_lessons r
LEFT JOIN booking_times t ON t.text = r.booking_ts
LEFT JOIN lesson_lengths h ON h.text = r.hours_booked
