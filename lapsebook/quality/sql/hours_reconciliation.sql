WITH staged AS (
    SELECT CAST(date_trunc('month', booked_at) AS DATE) AS booking_month,
        sum(hours) AS staged_hours,
        sum(if(n_cycles = 0, hours, 0)) AS orphan_hours,
        sum(if(n_cycles > 1, hours * (n_cycles - 1), 0)) AS extra_hours,
        sum(if(CAST(booked_at AS DATE) > DATE '$as_of', hours * n_cycles, 0)) AS future_hours
    FROM (SELECT *, ifnull(hours_booked, 0) AS hours FROM lesson_coverage)
    GROUP BY ALL
),
growth AS (
    SELECT snapshot_date, hours_booked_to_date
        - lag(hours_booked_to_date, 1, 0) OVER (PARTITION BY payment_id ORDER BY day_in_cycle)
        AS hours
    FROM mart_breakage_daily
)
SELECT staged.*, CAST(ifnull((
    SELECT sum(hours) FROM growth WHERE date_trunc('month', snapshot_date) = booking_month
), 0) AS DECIMAL(38, 2)) AS reported_hours
FROM staged
