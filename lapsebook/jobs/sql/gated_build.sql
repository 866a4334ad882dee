WITH RECURSIVE nodes (model, needs, n_rows) AS (
    SELECT 'raw_students', [], count(*) FROM raw_students
    UNION ALL SELECT 'raw_payments', [], count(*) FROM raw_payments
    UNION ALL SELECT 'raw_lessons', [], count(*) FROM raw_lessons
    UNION ALL SELECT 'stg_students', ['raw_students'], count(*) FROM stg_students
    UNION ALL SELECT 'stg_payments', ['raw_payments'], count(*) FROM stg_payments
    UNION ALL SELECT 'stg_lessons', ['raw_lessons'], count(*) FROM stg_lessons
    UNION ALL SELECT 'int_payment_cycles', ['stg_payments'], count(*) FROM int_payment_cycles
    UNION ALL SELECT 'int_lesson_cycles', ['int_payment_cycles', 'stg_lessons'], count(*)
        FROM int_lesson_cycles
    UNION ALL SELECT 'int_cycle_daily_progress', ['int_lesson_cycles'], count(*)
        FROM int_cycle_daily_progress
    UNION ALL SELECT 'int_segment_burn_curves', ['int_cycle_daily_progress'], count(*)
        FROM int_segment_burn_curves
    UNION ALL SELECT 'mart_breakage_daily', ['int_segment_burn_curves', 'stg_students'], count(*)
        FROM mart_breakage_daily
),
errors AS (SELECT model, count(*) FILTER (status = 'error') AS n FROM quality_report GROUP BY ALL),
skipped (model) AS (
    SELECT nodes.model FROM nodes JOIN errors ON errors.n > 0 AND errors.model IN nodes.needs
    UNION
    SELECT nodes.model FROM nodes JOIN skipped ON skipped.model IN nodes.needs
)
SELECT model,
    CASE WHEN is_skipped THEN 'skipped' WHEN n > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(status = 'skipped', NULL, n_rows) AS row_count,
    if(status = 'skipped', NULL, n) AS failed_checks
FROM nodes
JOIN errors USING (model)
LEFT JOIN (SELECT model, true AS is_skipped FROM skipped) USING (model)
