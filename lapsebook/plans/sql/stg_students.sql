-- with signup_times: read_times table=$raw_students column=join_ts
SELECT r.student_id, t.value AS joined_at,
    r.country_code, r.acquisition_channel, r.persona, r.first_subject
FROM $raw_students r
LEFT JOIN signup_times t ON t.text = r.join_ts
