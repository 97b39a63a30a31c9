-- What each export file brought: lines, rejects, missing values, time span and readings no earlier file had.
WITH accepted AS (
    SELECT f.file_id, f.meter_id, f.received_at, r.reading_ts, r.global_active_power
    FROM ingest_raw_exports r JOIN export_files f USING (file_id)
),
first_seen AS (
    SELECT meter_id, reading_ts, arg_min(file_id, (received_at, file_id)) AS file_id FROM accepted GROUP BY ALL
)
SELECT f.file_id, f.meter_id,
    (SELECT count(*) FROM export_lines l WHERE l.file_id = f.file_id)::BIGINT AS lines,
    (SELECT count(*) FROM accepted a WHERE a.file_id = f.file_id)::BIGINT AS accepted,
    (SELECT count(*) FROM ingest_rejected_lines r WHERE r.file_id = f.file_id)::BIGINT AS rejected,
    (SELECT count(*) FROM accepted a WHERE a.file_id = f.file_id AND a.global_active_power IS NULL)::BIGINT AS missing_active_power,
    (SELECT min(reading_ts) FROM accepted a WHERE a.file_id = f.file_id) AS first_ts,
    (SELECT max(reading_ts) FROM accepted a WHERE a.file_id = f.file_id) AS last_ts,
    (SELECT count(*) FROM first_seen s WHERE s.file_id = f.file_id)::BIGINT AS new_times
FROM export_files f
