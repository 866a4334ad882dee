-- Every dated payment and day with the curve of the cycles that had closed by that day.
WITH days AS (
    SELECT *, arg_max(hours_booked_to_date, day_in_cycle) OVER (PARTITION BY payment_id) AS in_all
    FROM days_with_curves
    WHERE snapshot_date IS NOT NULL
),
cohorts AS (
    SELECT plan_hours, is_renewal, day_in_cycle, snapshot_date, close_date, count(*) AS n,
        sum(hours_booked_to_date) AS by_today, sum(in_all) AS by_close
    FROM days
    GROUP BY ALL
),
known AS (
    SELECT plan_hours, is_renewal, day_in_cycle, asking.snapshot_date,
        CAST(sum(closed.n) AS BIGINT) AS n_closed_cycles,
        sum(closed.by_today) / sum(closed.n) / nullif(plan_hours, 0) AS pct_booked_today,
        sum(closed.by_close) / sum(closed.n) / nullif(plan_hours, 0) AS pct_booked_final
    FROM cohorts asking
    JOIN cohorts closed USING (plan_hours, is_renewal, day_in_cycle)
    WHERE closed.close_date <= asking.snapshot_date
    GROUP BY 1, 2, 3, 4
)
SELECT payment_id, snapshot_date, day_in_cycle, plan_hours, price_per_hour_usd,
    hours_booked_to_date, actual_breakage_usd, known.n_closed_cycles, known.pct_booked_today,
    known.pct_booked_final
FROM days
LEFT JOIN known USING (plan_hours, is_renewal, day_in_cycle, snapshot_date)
