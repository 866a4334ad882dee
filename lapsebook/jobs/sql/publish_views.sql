SELECT 'stg_students' AS model, * FROM stg_students
UNION ALL BY NAME SELECT 'stg_payments' AS model, * FROM stg_payments
UNION ALL BY NAME SELECT 'stg_lessons' AS model, * FROM stg_lessons
