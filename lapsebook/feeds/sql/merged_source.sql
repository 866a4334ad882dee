-- A source after all the changes of its feed.
SELECT *, CAST(NULL AS BIGINT) AS last_change_id FROM $source ANTI JOIN $feed USING ($key)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (change_id, received_at, is_deleted), change_id AS last_change_id
FROM $feed f
WHERE NOT is_deleted AND change_id = (SELECT max(change_id) FROM $feed g WHERE g.$key = f.$key)
