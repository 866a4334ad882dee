SELECT *
FROM (
    SELECT 'stg_payments' AS model, payment_id AS record_id, student_id FROM stg_payments
    UNION ALL SELECT 'stg_lessons', lesson_id, student_id FROM stg_lessons
    UNION ALL SELECT 'int_payment_cycles', payment_id, student_id FROM int_payment_cycles
)
ANTI JOIN stg_students USING (student_id)
WHERE student_id IS NOT NULL
