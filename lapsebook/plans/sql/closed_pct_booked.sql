SELECT payment_id, day_in_cycle, plan_hours, is_renewal,
    CAST(hours_booked_to_date AS DOUBLE) / nullif(plan_hours, 0) AS pct_booked
FROM int_cycle_daily_progress
WHERE is_closed
