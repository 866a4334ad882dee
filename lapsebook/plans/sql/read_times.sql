-- Every readable time text of a column, with its value.
SELECT DISTINCT $column AS text, TRY_CAST(trim($column, ' ') AS TIMESTAMP) AS value
FROM $table
WHERE regexp_full_match(
        $column, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
    AND trim($column, ' ') NOT LIKE '0000%'
