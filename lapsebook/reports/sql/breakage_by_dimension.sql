SELECT dimension, dimension_value, is_closed, count(*) AS n_payments, sum(c.paid_usd) AS paid_usd,
    sum(c.commission_revenue_usd) AS commission_revenue_usd, fsum(c.breakage_usd) AS breakage_usd,
    fsum(c.breakage_usd) / nullif(sum(c.paid_usd), 0) AS breakage_rate
FROM (
    SELECT *, unnest(['country_code', 'acquisition_channel', 'is_renewal']) AS dimension,
        unnest([country_code, acquisition_channel, is_renewal::VARCHAR]) AS dimension_value
    FROM current_breakage
) c
GROUP BY ALL
