-- The loaded lines of the CSV export, with their first two fields read as ids.
-- with first_ids: read_numbers table=load_seed_csv column=field_values[1] scale=0
-- with second_ids: read_numbers table=load_seed_csv column=field_values[2] scale=0
SELECT source_name, field_values AS f,
    TRY_CAST(a.value AS BIGINT) AS first_id, TRY_CAST(b.value AS BIGINT) AS second_id
FROM load_seed_csv
LEFT JOIN first_ids a ON a.text = field_values[1]
LEFT JOIN second_ids b ON b.text = field_values[2]
WHERE status = 'loaded'
