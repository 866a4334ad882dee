SELECT payment_id, day_in_cycle, hours_booked_to_date, commission_revenue_usd, method_used,
    breakage_usd
FROM mart_breakage_daily
WHERE NOT is_closed AND snapshot_date = DATE '$as_of'
