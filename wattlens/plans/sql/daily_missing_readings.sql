-- Readings without active power per meter and day, every day from the first reading to the last.
WITH per_day AS (
    SELECT meter_id, reading_ts::DATE AS day, count(*) FILTER (WHERE global_active_power IS NULL) AS missing
    FROM current_readings GROUP BY ALL
),
days AS (
    SELECT meter_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM per_day GROUP BY meter_id
)
SELECT d.meter_id, d.day, coalesce(p.missing, 0)::BIGINT AS missing
FROM days d LEFT JOIN per_day p USING (meter_id, day)
