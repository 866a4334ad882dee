-- The days of later cycles, under each way of segmenting, with curves from the earlier cycles.
WITH segmented AS (
    SELECT *, CAST(hours_booked_to_date AS DOUBLE) / plan_hours AS share,
        unnest(['none', 'plan', 'plan_renewal', 'country_code', 'acquisition_channel', 'persona',
            'first_subject']) AS scheme,
        unnest([json_array(), json_array(plan_hours), json_array(plan_hours, is_renewal),
            json_array(plan_hours, is_renewal, country_code),
            json_array(plan_hours, is_renewal, acquisition_channel),
            json_array(plan_hours, is_renewal, persona),
            json_array(plan_hours, is_renewal, first_subject)]) AS segment
    FROM daily_positions
    WHERE plan_hours > 0 AND actual_breakage_usd IS NOT NULL
),
learned AS (
    SELECT scheme, segment, day_in_cycle, count(*) AS n, favg(share) AS today,
        arg_max(favg(share), day_in_cycle) OVER (PARTITION BY scheme, segment) AS at_close
    FROM segmented
    WHERE close_date <= DATE '2026-01-31'
    GROUP BY 1, 2, 3
)
SELECT scheme, day_in_cycle, plan_hours, price_per_hour_usd, hours_booked_to_date,
    actual_breakage_usd, n AS n_closed_cycles, today AS pct_booked_today,
    at_close AS pct_booked_final
FROM segmented
LEFT JOIN learned USING (scheme, segment, day_in_cycle)
WHERE cycle_start_date > DATE '2026-01-31'
