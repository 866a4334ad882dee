SELECT DATE '$as_of' AS as_of_date, payment_id, is_closed, hours_booked_to_date,
    commission_revenue_usd, method_used, breakage_usd
FROM current_breakage
