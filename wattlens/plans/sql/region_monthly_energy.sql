-- Per normalised region and month, total energy and the number of meters with rows.
WITH per_meter AS (
    SELECT meter_id, month, coalesce(sum(total_wh), 0) AS wh
    FROM clean_meter_readings GROUP BY ALL
)
SELECT lower(nfc_normalize(trim(m.region))) AS region, p.month, sum(p.wh) / 1000 AS kwh, count(*)::BIGINT AS meters
FROM per_meter p LEFT JOIN meters m USING (meter_id)
GROUP BY ALL
