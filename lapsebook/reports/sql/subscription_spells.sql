WITH gaps AS (
    SELECT *, cycle_start_date - $cycle_days
        - lag(cycle_start_date) OVER (PARTITION BY student_id ORDER BY cycle_number) AS gap
    FROM int_payment_cycles
    WHERE student_id IS NOT NULL AND cycle_start_date <= DATE '$as_of'
)
SELECT student_id, spell_number, min(cycle_start_date) AS start_date,
    max(cycle_start_date) + $cycle_days AS end_date, count(*) AS n_payments,
    first(gap ORDER BY cycle_number) AS days_since_previous, end_date > DATE '$as_of' AS is_active
FROM (
    SELECT *, 1 + count(*) FILTER (gap > 0) OVER (PARTITION BY student_id ORDER BY cycle_number)
        AS spell_number
    FROM gaps
)
GROUP BY 1, 2
