-- Runs of readings without active power: rows of a run share the row number of the run's preceding value.
WITH numbered AS (
    SELECT meter_id, reading_ts, global_active_power,
        row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts) AS g
    FROM current_readings
),
keyed AS (
    SELECT *, coalesce(max(CASE WHEN global_active_power IS NOT NULL THEN g END)
        OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run_key
    FROM numbered
)
SELECT meter_id, min(reading_ts) AS run_start, max(reading_ts) AS run_end, count(*)::BIGINT AS run_rows,
    count(*) <= 15 AS eligible, count(*) <= 15 AND run_key > 0 AS filled
FROM keyed
WHERE global_active_power IS NULL
GROUP BY meter_id, run_key
