SELECT model, column_name, key_value, count(*) AS n_records
FROM key_values
GROUP BY ALL
HAVING count(key_value) > 1
