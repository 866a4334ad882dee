SELECT CAST(date_trunc('month', cycle_start) AS DATE) AS start_month,
    CASE WHEN offset_us = 0 THEN 'exact'
        WHEN offset_us BETWEEN -1000000 AND 1000000 THEN 'jitter'
        WHEN offset_days = 0 THEN 'same_date'
        WHEN offset_us < 0 THEN 'early'
        ELSE 'late' END AS timing,
    count(*) AS n_renewals, count(*) FILTER (offset_days <> 0) AS n_other_date,
    min(offset_us) AS min_offset_us, max(offset_us) AS max_offset_us
FROM (
    SELECT *, epoch_us(cycle_start) - epoch_us(p.previous_cycle_end) AS offset_us,
        date_diff('day', p.previous_cycle_end, cycle_start) AS offset_days
    FROM previous_cycle_end p
)
WHERE student_id IS NOT NULL AND offset_us IS NOT NULL
GROUP BY ALL
