WITH keyed (model, key_column, required) AS (VALUES
    ('raw_students', 'student_id', []),
    ('raw_payments', 'payment_id', ['student_id']),
    ('raw_lessons', 'lesson_id', ['student_id']),
    ('stg_students', 'student_id', ['joined_at']),
    ('stg_payments', 'payment_id',
        ['student_id', 'payment_at', 'plan_hours', 'price_per_hour_usd']),
    ('stg_lessons', 'lesson_id', ['student_id', 'booked_at', 'hours_booked']),
    ('int_payment_cycles', 'payment_id', ['student_id']),
    ('int_lesson_cycles', 'lesson_id', ['payment_id']),
    ('int_cycle_daily_progress', 'payment_snapshot_key', []),
    ('int_segment_burn_curves', 'segment_day_key', []),
    ('mart_breakage_daily', 'payment_snapshot_key', ['breakage_usd', 'is_current_snapshot'])
),
declared (model, check_name, column_name, severity) AS (
    SELECT model, unnest(['unique', 'not_null']), key_column, 'error' FROM keyed
    UNION ALL SELECT model, 'not_null', unnest(required), 'warn' FROM keyed
    UNION ALL SELECT *, 'warn' FROM (VALUES
        ('stg_payments', 'accepted_values', 'plan_hours'),
        ('mart_breakage_daily', 'accepted_values', 'method_used'),
        ('stg_payments', 'relationships', 'student_id'),
        ('stg_lessons', 'relationships', 'student_id'),
        ('int_payment_cycles', 'relationships', 'student_id'),
        ('stg_lessons', 'hours_booked_positive', NULL),
        ('stg_payments', 'plan_hours_positive', NULL),
        ('int_payment_cycles', 'cycles_contiguous', NULL),
        ('int_lesson_cycles', 'no_overbooking', NULL),
        ('mart_breakage_daily', 'one_current_snapshot', NULL),
        ('mart_breakage_daily', 'breakage_not_negative', NULL))
),
violations (model, check_name, column_name) AS (
    SELECT model, 'unique', column_name FROM check_unique
    UNION ALL SELECT model, 'not_null', column_name FROM check_not_null
    UNION ALL SELECT model, 'accepted_values', column_name FROM check_accepted_values
    UNION ALL SELECT model, 'relationships', 'student_id' FROM check_relationships
    UNION ALL SELECT 'stg_lessons', 'hours_booked_positive', NULL FROM check_hours_booked_positive
    UNION ALL SELECT 'stg_payments', 'plan_hours_positive', NULL FROM check_plan_hours_positive
    UNION ALL SELECT 'int_payment_cycles', 'cycles_contiguous', NULL FROM check_cycles_contiguous
    UNION ALL SELECT 'int_lesson_cycles', 'no_overbooking', NULL FROM check_no_overbooking
    UNION ALL SELECT 'mart_breakage_daily', 'breakage_not_negative', NULL
        FROM check_breakage_not_negative
    UNION ALL SELECT 'mart_breakage_daily', 'one_current_snapshot', NULL
        FROM int_payment_cycles LEFT JOIN current_rows_per_payment USING (payment_id)
        WHERE cycle_start_date <= DATE '$as_of' AND current_snapshot_rows IS DISTINCT FROM 1
)
SELECT d.*, count(v.model) AS failures, if(count(v.model) = 0, 'pass', d.severity) AS status
FROM declared d
LEFT JOIN violations v ON v.model = d.model AND v.check_name = d.check_name
    AND v.column_name IS NOT DISTINCT FROM d.column_name
GROUP BY 1, 2, 3, 4
