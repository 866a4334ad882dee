SELECT source_name, record_id, student_id,
    list(column_name ORDER BY place) AS failed_columns, list(raw ORDER BY place) AS raw_values
FROM source_cells
WHERE raw IS NOT NULL AND staged IS NULL
GROUP BY source_name, row_key, record_id, student_id
