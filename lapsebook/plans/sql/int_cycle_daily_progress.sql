SELECT d.payment_id, d.cycle_start, d.cycle_start_date + CAST(d.n AS INTEGER) AS snapshot_date,
    d.n AS day_in_cycle, d.plan_hours, d.is_renewal, d.is_closed,
    CAST(coalesce((
        SELECT sum(l.hours_booked) FROM int_lesson_cycles l
        WHERE l.payment_id = d.payment_id AND l.booked_date - d.cycle_start_date <= d.n
    ), 0) AS DECIMAL(38, 2)) AS hours_booked_to_date,
    format('{}|{}', d.payment_id, snapshot_date) AS payment_snapshot_key
FROM (SELECT *, unnest(generate_series(0, $cycle_days)) AS n FROM int_payment_cycles) d
WHERE d.cycle_start IS NULL OR d.n <= DATE '$as_of' - d.cycle_start_date
