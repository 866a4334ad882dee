-- with all_lessons: lesson_coverage raw_lessons=raw_lessons
SELECT lesson_id, student_id, booked_at::VARCHAR AS booking_ts, hours_booked::VARCHAR AS hours_booked
FROM (SELECT DISTINCT * FROM all_lessons WHERE COLUMNS(*) IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY lesson_id) = 1 AND n_cycles <= 1
