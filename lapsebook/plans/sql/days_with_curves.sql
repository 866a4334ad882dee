SELECT d.*, c.student_id, c.price_per_hour_usd, c.cycle_start_date, c.cycle_number,
    CAST(c.cycle_end_exclusive AS DATE) AS close_date,
    b.n_closed_cycles, b.avg_pct_booked AS pct_booked_today, b.pct_booked_final,
    CAST(min(if(d.is_closed, d.plan_hours - d.hours_booked_to_date, NULL)) OVER payment
        * c.price_per_hour_usd AS DECIMAL(38, 4)) AS actual_breakage_usd,
    d.day_in_cycle = max(d.day_in_cycle) OVER payment AS is_current_snapshot
FROM int_cycle_daily_progress d
LEFT JOIN (
    SELECT *, arg_max(avg_pct_booked, day_in_cycle) OVER (PARTITION BY plan_hours, is_renewal)
        AS pct_booked_final
    FROM int_segment_burn_curves
) b USING (plan_hours, is_renewal, day_in_cycle)
JOIN int_payment_cycles c ON c.payment_id = d.payment_id
WINDOW payment AS (PARTITION BY d.payment_id)
