SELECT snapshot_date, count(*) AS n_cycles, count(DISTINCT student_id) AS n_students,
    CAST(sum(balance) AS DECIMAL(38, 2)) AS unbooked_hours,
    CAST(ifnull(sum(balance * price_per_hour_usd), 0) AS DECIMAL(38, 4)) AS unbooked_usd
FROM (SELECT *, greatest(plan_hours - hours_booked_to_date, 0) AS balance FROM daily_positions)
WHERE snapshot_date IS NOT NULL AND day_in_cycle < $cycle_days
GROUP BY ALL
