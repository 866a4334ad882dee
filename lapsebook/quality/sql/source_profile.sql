SELECT source_name, column_name, count(*) AS n_rows,
    count(*) FILTER (raw IS NULL) AS n_null,
    count(raw) FILTER (staged IS NULL) AS n_unreadable,
    count(DISTINCT staged) AS n_distinct,
    max(length(raw)) FILTER (NOT ends_with(column_name, '_id')) AS max_length
FROM source_cells
GROUP BY ALL
