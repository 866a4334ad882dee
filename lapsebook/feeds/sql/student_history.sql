WITH states AS (
    SELECT student_id, false AS is_deleted, country_code, acquisition_channel, persona,
        first_subject
    FROM raw_students
    UNION BY NAME
    SELECT * EXCLUDE (join_ts) FROM student_feed WHERE NOT is_deleted
    UNION BY NAME
    SELECT student_id, is_deleted, change_id, received_at FROM student_feed WHERE is_deleted
),
versions AS (
    SELECT *, to_json([is_deleted::VARCHAR, country_code, acquisition_channel, persona,
        first_subject]) AS state
    FROM states
    WHERE student_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY student_id ORDER BY change_id NULLS FIRST)
)
SELECT student_id, row_number() OVER history AS version_number, is_deleted, country_code,
    acquisition_channel, persona, first_subject, change_id AS from_change_id, received_at,
    lead(change_id) OVER history AS to_change_id, to_change_id IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY student_id ORDER BY change_id NULLS FIRST)
