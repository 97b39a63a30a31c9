-- Every current reading with the number of its run of present or missing active power, and the length of missing runs.
SELECT meter_id, reading_ts, gap_id,
    CASE WHEN missing THEN count(*) OVER (PARTITION BY meter_id, gap_id) END AS gap_rows
FROM (
    SELECT meter_id, reading_ts, missing,
        sum(CASE WHEN missing IS DISTINCT FROM earlier THEN 1 ELSE 0 END) OVER (PARTITION BY meter_id ORDER BY reading_ts)::BIGINT AS gap_id
    FROM (
        SELECT meter_id, reading_ts, global_active_power IS NULL AS missing,
            lag(global_active_power IS NULL) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS earlier
        FROM current_readings
    )
)
