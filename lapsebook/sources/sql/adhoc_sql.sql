SELECT country_code, count(*) AS n_students,
    count(*) FILTER (n_paid > 0) AS n_paying_students,
    CAST(sum(n_paid) AS BIGINT) AS n_payments,
    CAST(sum(n_booked) AS BIGINT) AS n_lessons
FROM (
    SELECT country_code,
        (SELECT count(*) FROM raw_payments p WHERE p.student_id = s.student_id) AS n_paid,
        (SELECT count(*) FROM raw_lessons l WHERE l.student_id = s.student_id) AS n_booked
    FROM raw_students s
)
GROUP BY ALL
