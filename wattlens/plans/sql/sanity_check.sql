-- Post-load checks per meter over the stored rows as they are.
SELECT meter_id, count(*)::BIGINT AS row_count, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    count(*) FILTER (WHERE global_active_power IS NULL OR isnan(global_active_power))::BIGINT AS missing_active_power
FROM meter_readings
GROUP BY meter_id
