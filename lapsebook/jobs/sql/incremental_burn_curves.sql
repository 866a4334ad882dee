-- with week_0: int_segment_burn_curves as_of=2026-03-27
-- with week_1: int_segment_burn_curves as_of=2026-04-03
-- with week_2: int_segment_burn_curves as_of=2026-04-10
-- with week_3: int_segment_burn_curves as_of=2026-04-17
SELECT * EXCLUDE (segment_day_key)
FROM (
    SELECT DATE '2026-03-27' AS as_of_date, * FROM week_0
    UNION ALL SELECT DATE '2026-04-03', * FROM week_1
    UNION ALL SELECT DATE '2026-04-10', * FROM week_2
    UNION ALL SELECT DATE '2026-04-17', * FROM week_3
)
