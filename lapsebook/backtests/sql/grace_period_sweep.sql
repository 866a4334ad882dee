SELECT grace_days, count(*) FILTER (hours > 0) AS n_payments,
    CAST(sum(greatest(hours, 0)) AS DECIMAL(38, 2)) AS rescued_hours,
    ifnull(sum(hours * price) FILTER (hours > 0), 0) AS breakage_lost_usd,
    ifnull(sum(hours * price * 0.2) FILTER (hours > 0), 0) AS commission_gained_usd
FROM (
    SELECT grace_days, price, least(expired, sum(ifnull(hours_booked, 0))) AS hours
    FROM (SELECT unnest([1, 3, 7, 14]) AS grace_days)
    LEFT JOIN (
        SELECT * FROM orphan_lessons
        JOIN (
            SELECT payment_id, price_per_hour_usd AS price,
                min(plan_hours - hours_booked_to_date) AS expired
            FROM daily_positions
            WHERE actual_breakage_usd IS NOT NULL AND close_date + 14 <= DATE '$as_of'
            GROUP BY ALL
        ) ON payment_id = previous_payment_id
    ) ON days_after_close <= grace_days
    GROUP BY grace_days, payment_id, price, expired
)
GROUP BY ALL
