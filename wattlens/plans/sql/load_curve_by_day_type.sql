-- Mean active power per meter and hour, weekdays and weekends side by side.
SELECT meter_id, hour(reading_ts)::INTEGER AS hour,
    avg(global_active_power) FILTER (WHERE dayofweek(reading_ts) NOT IN (0, 6)) AS weekday_kw,
    avg(global_active_power) FILTER (WHERE dayofweek(reading_ts) IN (0, 6)) AS weekend_kw
FROM clean_meter_readings
WHERE global_active_power IS NOT NULL
GROUP BY ALL
