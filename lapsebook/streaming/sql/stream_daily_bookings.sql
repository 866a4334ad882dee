SELECT CAST(booked_at AS DATE) AS booked_date, country_code, count(*) AS n_lessons,
    CAST(sum(ifnull(hours_booked, 0)) AS DECIMAL(38, 2)) AS total_hours_booked
FROM stg_lessons
LEFT JOIN stg_students USING (student_id)
WHERE booked_at IS NOT NULL
GROUP BY ALL
