-- Every readable number text of a column, with its value at the given scale.
SELECT DISTINCT $column AS text, TRY_CAST(trim($column, ' ') AS DECIMAL(30, $scale)) AS value
FROM $table
WHERE regexp_full_match($column, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
