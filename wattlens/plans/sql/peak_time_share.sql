-- Fraction of each meter's rows in the peak band (06:00 to 22:00) and off-peak.
SELECT meter_id, hour(reading_ts) >= 6 AND hour(reading_ts) < 22 AS is_peak,
    count(*) / sum(count(*)) OVER (PARTITION BY meter_id) AS row_share
FROM clean_meter_readings
GROUP BY meter_id, is_peak
