-- The closing balance is read off the cycles still running, not added up from the movements.
WITH days AS (
    SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS revenue_month,
        hours_booked_to_date - lag(hours_booked_to_date, 1, 0) OVER so_far AS hours_today,
        max(hours_booked_to_date) OVER so_far - hours_booked_to_date AS hours_given_back,
        day_in_cycle = $cycle_days AS closes,
        snapshot_date = least(last_day(snapshot_date), DATE '$as_of') AS ends_month
    FROM daily_positions
    WHERE snapshot_date IS NOT NULL AND paid_usd IS NOT NULL
    WINDOW so_far AS (PARTITION BY payment_id ORDER BY day_in_cycle)
),
months AS (
    SELECT revenue_month,
        CAST(ifnull(sum(d.paid_usd) FILTER (day_in_cycle = 0), 0) AS DECIMAL(38, 4)) AS paid_usd,
        ifnull(sum(hours_today * price_per_hour_usd), 0) AS booked_usd,
        ifnull(sum(actual_breakage_usd) FILTER (closes), 0) AS breakage_usd,
        ifnull(sum(hours_given_back * price_per_hour_usd) FILTER (closes), 0) AS given_back_usd,
        ifnull(sum((plan_hours - hours_booked_to_date) * price_per_hour_usd)
            FILTER (ends_month AND NOT closes), 0) AS closing_usd
    FROM days d
    GROUP BY ALL
)
SELECT revenue_month, lag(closing_usd, 1, 0) OVER (ORDER BY revenue_month) AS opening_usd,
    * EXCLUDE (revenue_month)
FROM months
