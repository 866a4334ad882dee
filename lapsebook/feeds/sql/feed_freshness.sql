-- with record_times: read_times table=delivered_changes column=record_ts
SELECT feed_name, CAST(received_at AS DATE) AS received_date, count(*) AS n_rows,
    count(DISTINCT change_id) AS n_changes,
    count(DISTINCT change_id) FILTER (is_deleted) AS n_deletes,
    count(DISTINCT change_id) FILTER (record_id IS NULL) AS n_keyless,
    count(DISTINCT change_id) FILTER (newest_before > change_id) AS n_out_of_order,
    min(t.value) FILTER (NOT is_deleted) AS oldest_record_at
FROM (
    SELECT *, max(change_id) OVER (PARTITION BY feed_name ORDER BY received_at
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_before
    FROM delivered_changes
)
LEFT JOIN record_times t ON t.text = record_ts
GROUP BY ALL
