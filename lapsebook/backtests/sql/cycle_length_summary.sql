SELECT $cycle_days AS cycle_length_days, count(*) FILTER (is_closed) AS n_closed,
    count(*) FILTER (NOT is_closed) AS n_open,
    ifnull(sum(c.commission_revenue_usd), 0) AS commission_revenue_usd,
    ifnull(fsum(c.breakage_usd), 0) AS breakage_usd,
    (SELECT count(*) FROM lesson_coverage WHERE n_cycles = 0) AS n_orphan_lessons,
    (SELECT count(*) FROM lesson_coverage WHERE n_cycles > 1) AS n_shared_lessons
FROM current_breakage c
