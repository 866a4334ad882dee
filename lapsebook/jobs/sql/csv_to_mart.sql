-- with published: gated_mart raw_students=csv_students raw_payments=csv_payments raw_lessons=csv_lessons
SELECT * FROM published
