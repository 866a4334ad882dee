SELECT country_code,
    CAST(row_number() OVER (PARTITION BY country_code
        ORDER BY round(breakage_usd, 6) DESC, payment_id) AS INTEGER) AS list_position,
    payment_id, student_id, close_date,
    CAST(plan_hours - hours_booked_to_date AS DECIMAL(38, 2)) AS unbooked_hours, breakage_usd
FROM current_breakage
WHERE NOT is_closed AND close_date <= DATE '$as_of' + 7 AND round(breakage_usd, 6) > 0
QUALIFY list_position <= 20
