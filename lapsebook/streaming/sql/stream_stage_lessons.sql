-- with numbered_staged: stg_lessons raw_lessons=numbered_lessons
SELECT DISTINCT r.own_id AS lesson_id, s.student_id, s.booked_at, s.hours_booked
FROM numbered_lessons r
JOIN numbered_staged s ON s.lesson_id = r.lesson_id
WHERE (r.booking_ts IS NULL) = (s.booked_at IS NULL)
    AND (r.hours_booked IS NULL) = (s.hours_booked IS NULL)
