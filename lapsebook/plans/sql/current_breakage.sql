SELECT payment_id, student_id, plan_hours, price_per_hour_usd, cycle_number, cycle_start_date,
    close_date, is_renewal, is_closed, hours_booked_to_date, paid_usd, commission_revenue_usd,
    method_used, actual_breakage_usd, breakage_usd, country_code, acquisition_channel
FROM daily_positions
WHERE is_current_snapshot
