SELECT payment_id, student_id, close_date, hours_booked_to_date, commission_revenue_usd,
    actual_breakage_usd
FROM current_breakage
WHERE is_closed
