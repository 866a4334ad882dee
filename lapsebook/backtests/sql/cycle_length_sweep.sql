-- with days_14: cycle_length_summary cycle_days=14
-- with days_21: cycle_length_summary cycle_days=21
-- with days_28: cycle_length_summary cycle_days=28
-- with days_30: cycle_length_summary cycle_days=30
-- with days_35: cycle_length_summary cycle_days=35
FROM days_14 UNION ALL FROM days_21 UNION ALL FROM days_28
UNION ALL FROM days_30 UNION ALL FROM days_35
