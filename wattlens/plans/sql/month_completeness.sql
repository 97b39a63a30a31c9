-- Days' worth of non-missing readings per meter and month, every month from the first reading to the last.
WITH per_month AS (
    SELECT meter_id, month, count(global_active_power) AS readings
    FROM clean_meter_readings GROUP BY ALL
),
months AS (
    SELECT meter_id, strftime(unnest(generate_series(strptime(min(month) || '-01', '%Y-%m-%d'),
        strptime(max(month) || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM per_month GROUP BY meter_id
)
SELECT s.meter_id, s.month, coalesce(p.readings, 0)::BIGINT AS readings,
    coalesce(p.readings, 0) * m.interval_seconds / 86400.0 AS days_of_data
FROM months s LEFT JOIN per_month p USING (meter_id, month) LEFT JOIN meters m USING (meter_id)
