SELECT first_id AS lesson_id, second_id AS student_id, f[3] AS booking_ts, f[4] AS hours_booked
FROM exported_records
WHERE source_name = 'raw_lessons'
