SELECT model, column_name, record_id FROM key_values WHERE key_value IS NULL
UNION ALL
SELECT model, unnest(list_filter(missing, lambda name: name IS NOT NULL)), record_id
FROM (
    SELECT 'raw_payments' AS model, payment_id AS record_id,
        [if(student_id IS NULL, 'student_id', NULL)] AS missing FROM raw_payments
    UNION ALL SELECT 'raw_lessons', lesson_id,
        [if(student_id IS NULL, 'student_id', NULL)] FROM raw_lessons
    UNION ALL SELECT 'stg_students', student_id,
        [if(joined_at IS NULL, 'joined_at', NULL)] FROM stg_students
    UNION ALL SELECT 'stg_payments', payment_id,
        [if(student_id IS NULL, 'student_id', NULL), if(payment_at IS NULL, 'payment_at', NULL),
            if(plan_hours IS NULL, 'plan_hours', NULL),
            if(price_per_hour_usd IS NULL, 'price_per_hour_usd', NULL)] FROM stg_payments
    UNION ALL SELECT 'stg_lessons', lesson_id,
        [if(student_id IS NULL, 'student_id', NULL), if(booked_at IS NULL, 'booked_at', NULL),
            if(hours_booked IS NULL, 'hours_booked', NULL)] FROM stg_lessons
    UNION ALL SELECT 'int_payment_cycles', payment_id,
        [if(student_id IS NULL, 'student_id', NULL)] FROM int_payment_cycles
    UNION ALL SELECT 'int_lesson_cycles', lesson_id,
        [if(payment_id IS NULL, 'payment_id', NULL)] FROM int_lesson_cycles
    UNION ALL SELECT 'mart_breakage_daily', payment_id,
        [if(breakage_usd IS NULL, 'breakage_usd', NULL),
            if(is_current_snapshot IS NULL, 'is_current_snapshot', NULL)] FROM mart_breakage_daily
)
