SELECT first_id AS student_id, f[2] AS join_ts, f[3] AS country_code, f[4] AS acquisition_channel,
    f[5] AS persona, f[6] AS first_subject
FROM exported_records
WHERE source_name = 'raw_students'
