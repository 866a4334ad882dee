SELECT source_name,
    if(fits, 'loaded', 'rejected') AS status,
    if(fits, fields, NULL) AS field_values,
    if(fits, NULL, line_text) AS rejected_line
FROM (
    SELECT source_name, line_text,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(if(
                field LIKE '"%',
                replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                field), '')) AS fields,
        len(fields) = MAP {'raw_students': 6, 'raw_payments': 5, 'raw_lessons': 4}[source_name]
            AS fits
    FROM export_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
WHERE fits IS NOT NULL
