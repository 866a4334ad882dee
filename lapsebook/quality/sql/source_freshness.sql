SELECT source_name, max(day) FILTER (age >= 0) AS latest_date,
    count(*) FILTER (age = 0) AS n_rows_on_date,
    count(*) FILTER (age BETWEEN 1 AND $cycle_days) / $cycle_days AS usual_rows,
    count(*) FILTER (age < 0) AS n_future_rows,
    CASE WHEN n_rows_on_date = 0 THEN 'stale' WHEN 2 * n_rows_on_date < usual_rows THEN 'thin'
        ELSE 'fresh' END AS status
FROM (SELECT unnest(['raw_students', 'raw_payments', 'raw_lessons']) AS source_name)
LEFT JOIN (
    SELECT source_name, CAST(joined_at AS DATE) AS day, DATE '$as_of' - day AS age
    FROM (
        SELECT 'raw_students' AS source_name, joined_at FROM stg_students
        UNION ALL SELECT 'raw_payments', payment_at FROM stg_payments
        UNION ALL SELECT 'raw_lessons', booked_at FROM stg_lessons
    )
) USING (source_name)
GROUP BY source_name
