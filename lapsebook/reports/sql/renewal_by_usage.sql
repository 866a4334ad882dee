SELECT CASE WHEN hours_booked_to_date <= 0 THEN 'none'
        WHEN 2 * hours_booked_to_date < plan_hours THEN 'low'
        WHEN hours_booked_to_date < plan_hours THEN 'high'
        ELSE 'full' END AS usage_band,
    is_renewal, count(*) AS n_payments, count(*) FILTER (is_renewed) AS n_renewed,
    avg(CAST(is_renewed AS INTEGER)) AS renewal_rate,
    count(*) FILTER (is_renewed AND next_plan_hours > plan_hours) AS n_upgraded,
    count(*) FILTER (is_renewed AND next_plan_hours < plan_hours) AS n_downgraded
FROM renewal_outcomes
GROUP BY ALL
