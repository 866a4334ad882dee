SELECT payment_id, CAST(sum(hours_booked) AS DECIMAL(38, 2)) AS total_hours_booked
FROM int_lesson_cycles
GROUP BY ALL
HAVING count(payment_id) > 0
