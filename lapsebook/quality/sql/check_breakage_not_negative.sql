SELECT payment_id, snapshot_date, breakage_usd, commission_revenue_usd
FROM mart_breakage_daily
WHERE least(breakage_usd, commission_revenue_usd) < 0
