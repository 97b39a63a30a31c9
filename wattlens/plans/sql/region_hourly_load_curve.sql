-- Per normalised region and hour, the summed unrounded hourly means of the region's meters.
WITH curve AS (
    SELECT meter_id, hour(reading_ts)::INTEGER AS hour, avg(global_active_power) AS kw
    FROM clean_meter_readings GROUP BY ALL
)
SELECT lower(nfc_normalize(trim(m.region))) AS region, c.hour, sum(c.kw) AS load_kw, count(*)::BIGINT AS meters
FROM curve c LEFT JOIN meters m USING (meter_id)
WHERE c.kw IS NOT NULL
GROUP BY ALL
