-- Mean active power by hour for weekdays and weekends side by side, per view.
SELECT view_id, hour(reading_ts)::INTEGER AS hour,
    avg(global_active_power) FILTER (WHERE dayofweek(reading_ts) NOT IN (0, 6)) AS weekday_kw,
    avg(global_active_power) FILTER (WHERE dayofweek(reading_ts) IN (0, 6)) AS weekend_kw
FROM dashboard_selection
WHERE global_active_power IS NOT NULL
GROUP BY ALL
