-- The five earliest current readings of each meter.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts) AS rn FROM current_readings)
WHERE rn <= 5
