SELECT payment_id, count(*) AS current_snapshot_rows FROM current_breakage GROUP BY ALL
