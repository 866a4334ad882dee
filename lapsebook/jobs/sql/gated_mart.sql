-- The mart, provided that no key is null or repeated anywhere on the way to it.
SELECT * FROM mart_breakage_daily
WHERE (SELECT count(*) = count(DISTINCT student_id) FROM stg_students)
    AND (SELECT count(*) = count(DISTINCT payment_id) FROM stg_payments)
    AND (SELECT count(*) = count(DISTINCT lesson_id) FROM int_lesson_cycles)
    AND (SELECT count(*) = count(DISTINCT payment_snapshot_key) FROM int_cycle_daily_progress)
    AND (SELECT count(*) = count(DISTINCT segment_day_key) FROM int_segment_burn_curves)
