SELECT d.close_date, count(payment_id) AS n_payments,
    count(*) FILTER (method_used = 'linear') AS n_linear,
    ifnull(fsum(breakage_usd), 0) AS expected_breakage_usd,
    sum(expected_breakage_usd) OVER (ORDER BY d.close_date) AS cumulative_breakage_usd
FROM (SELECT DATE '$as_of' + CAST(unnest(range(1, $cycle_days + 1)) AS INTEGER) AS close_date) d
LEFT JOIN current_breakage c ON c.close_date = d.close_date
GROUP BY d.close_date
