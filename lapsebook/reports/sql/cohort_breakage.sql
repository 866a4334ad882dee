WITH members AS (
    SELECT student_id, CAST(date_trunc('month', joined_at) AS DATE) AS join_month,
        count(*) OVER (PARTITION BY join_month) AS cohort_size
    FROM stg_students
    WHERE joined_at IS NOT NULL
)
SELECT join_month, cycle_number, cohort_size, count(*) AS n_payments,
    count(*) / cohort_size AS reached_share,
    ifnull(sum(paid_usd) FILTER (c.actual_breakage_usd IS NOT NULL), 0) AS settled_paid_usd,
    ifnull(sum(c.actual_breakage_usd), 0) AS actual_breakage_usd,
    CAST(sum(c.actual_breakage_usd) AS DOUBLE) / nullif(settled_paid_usd, 0) AS breakage_rate
FROM current_breakage c
JOIN members USING (student_id)
WHERE cycle_start_date IS NOT NULL
GROUP BY 1, 2, 3
