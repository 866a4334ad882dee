SELECT concat_ws(',', if(grouping(persona) = 0, 'persona', NULL),
        if(grouping(first_subject) = 0, 'first_subject', NULL),
        if(grouping(plan_hours) = 0, 'plan_hours', NULL)) AS grouped_by,
    persona, first_subject, plan_hours, count(*) AS n_payments,
    count(DISTINCT student_id) AS n_students, sum(d.paid_usd) AS paid_usd,
    sum(d.actual_breakage_usd) AS actual_breakage_usd,
    CAST(sum(d.actual_breakage_usd) AS DOUBLE) / nullif(sum(d.paid_usd), 0) AS breakage_rate
FROM daily_positions d
WHERE is_current_snapshot AND d.actual_breakage_usd IS NOT NULL
GROUP BY CUBE (persona, first_subject, plan_hours)
HAVING count(*) > 0
