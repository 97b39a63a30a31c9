-- Rows whose sub-meters exceed the total, as a count and a percentage of all rows.
SELECT meter_id,
    count(*) FILTER (WHERE negative_unmetered)::BIGINT AS negative_rows,
    count(*)::BIGINT AS total_rows,
    100.0 * count(*) FILTER (WHERE negative_unmetered) / count(*) AS negative_pct
FROM clean_meter_readings
GROUP BY meter_id
