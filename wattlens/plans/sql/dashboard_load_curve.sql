-- Mean active power by hour of day over each view's range.
SELECT view_id, hour(reading_ts)::INTEGER AS hour, avg(global_active_power) AS avg_active_kw
FROM dashboard_selection GROUP BY ALL
