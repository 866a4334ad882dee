-- The key of every row of every source and model.
SELECT 'raw_students' AS model, 'student_id' AS column_name, student_id AS record_id,
    CAST(student_id AS VARCHAR) AS key_value FROM raw_students
UNION ALL SELECT 'stg_students', 'student_id', student_id, student_id FROM stg_students
UNION ALL SELECT 'raw_payments', 'payment_id', payment_id, payment_id FROM raw_payments
UNION ALL SELECT 'stg_payments', 'payment_id', payment_id, payment_id FROM stg_payments
UNION ALL SELECT 'int_payment_cycles', 'payment_id', payment_id, payment_id FROM int_payment_cycles
UNION ALL SELECT 'raw_lessons', 'lesson_id', lesson_id, lesson_id FROM raw_lessons
UNION ALL SELECT 'stg_lessons', 'lesson_id', lesson_id, lesson_id FROM stg_lessons
UNION ALL SELECT 'int_lesson_cycles', 'lesson_id', lesson_id, lesson_id FROM int_lesson_cycles
UNION ALL SELECT 'int_cycle_daily_progress', 'payment_snapshot_key', payment_id,
    payment_snapshot_key FROM int_cycle_daily_progress
UNION ALL SELECT 'int_segment_burn_curves', 'segment_day_key', NULL,
    segment_day_key FROM int_segment_burn_curves
UNION ALL SELECT 'mart_breakage_daily', 'payment_snapshot_key', payment_id,
    payment_snapshot_key FROM mart_breakage_daily
