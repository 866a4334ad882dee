SELECT lesson_id, student_id, booked_at, hours_booked FROM stg_lessons WHERE hours_booked <= 0
