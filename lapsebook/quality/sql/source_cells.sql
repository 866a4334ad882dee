-- Every value of every source beside what staging makes of it; booking rows are given numbers.
-- with numbered_staged: stg_lessons raw_lessons=numbered_lessons
SELECT 'raw_students' AS source_name, r.student_id AS row_key, r.student_id AS record_id,
    r.student_id, unnest([1, 2, 3, 4, 5, 6]) AS place,
    unnest(['student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona',
        'first_subject']) AS column_name,
    unnest([r.student_id::VARCHAR, join_ts, r.country_code, r.acquisition_channel, r.persona,
        r.first_subject]) AS raw,
    unnest([s.student_id::VARCHAR, joined_at::VARCHAR, s.country_code, s.acquisition_channel,
        s.persona, s.first_subject]) AS staged
FROM raw_students r JOIN stg_students s ON s.student_id = r.student_id
UNION ALL
SELECT 'raw_payments', r.payment_id, r.payment_id, r.student_id, unnest([1, 2, 3, 4, 5]),
    unnest(['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd']),
    unnest([r.payment_id::VARCHAR, r.student_id::VARCHAR, payment_ts, hours, r.price_per_hour_usd]),
    unnest([s.payment_id::VARCHAR, s.student_id::VARCHAR, payment_at::VARCHAR, plan_hours::VARCHAR,
        s.price_per_hour_usd::VARCHAR])
FROM raw_payments r JOIN stg_payments s ON s.payment_id = r.payment_id
UNION ALL
SELECT 'raw_lessons', r.lesson_id, r.own_id, r.student_id, unnest([1, 2, 3, 4]),
    unnest(['lesson_id', 'student_id', 'booking_ts', 'hours_booked']),
    unnest([r.own_id::VARCHAR, r.student_id::VARCHAR, booking_ts, r.hours_booked]),
    unnest([r.own_id::VARCHAR, s.student_id::VARCHAR, booked_at::VARCHAR, s.hours_booked::VARCHAR])
FROM numbered_lessons r JOIN numbered_staged s ON s.lesson_id = r.lesson_id
