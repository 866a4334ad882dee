SELECT 'raw_students' AS source_name,
    [CAST(student_id AS VARCHAR), join_ts, country_code, acquisition_channel, persona,
        first_subject] AS field_values
FROM raw_students
UNION ALL
SELECT 'raw_payments',
    [CAST(payment_id AS VARCHAR), CAST(student_id AS VARCHAR), payment_ts, hours,
        price_per_hour_usd]
FROM raw_payments
UNION ALL
SELECT 'raw_lessons',
    [CAST(lesson_id AS VARCHAR), CAST(student_id AS VARCHAR), booking_ts, hours_booked]
FROM raw_lessons
