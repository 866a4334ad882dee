-- with estimated_days: estimates days=days_with_curves
SELECT e.*, s.country_code, s.acquisition_channel, s.persona, s.first_subject, s.joined_at,
    CAST(plan_hours * price_per_hour_usd AS DECIMAL(38, 2)) AS paid_usd,
    CAST(0.2 * price_per_hour_usd * hours_booked_to_date AS DECIMAL(38, 5))
        AS commission_revenue_usd,
    ifnull(CAST(actual_breakage_usd AS DOUBLE), chosen_estimate_usd) AS breakage_usd
FROM estimated_days e
LEFT JOIN stg_students s ON s.student_id = e.student_id
