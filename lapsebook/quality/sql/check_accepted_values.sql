SELECT 'stg_payments' AS model, 'plan_hours' AS column_name,
    CAST(plan_hours AS VARCHAR) AS found_value, count(*) AS n_records
FROM stg_payments WHERE plan_hours NOT IN (4, 6, 8, 10, 12, 16, 20) GROUP BY plan_hours
UNION ALL
SELECT 'mart_breakage_daily', 'method_used', method_used, count(*)
FROM mart_breakage_daily WHERE method_used NOT IN ('linear', 'segment') GROUP BY method_used
