-- Per meter and day with rows, energy in the peak band (06:00 to 22:00) and off-peak.
SELECT meter_id, reading_ts::DATE AS day,
    coalesce(sum(total_wh), 0) / 1000 AS kwh,
    coalesce(sum(total_wh) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS peak_kwh,
    coalesce(sum(total_wh) FILTER (WHERE NOT (hour(reading_ts) >= 6 AND hour(reading_ts) < 22)), 0) / 1000 AS offpeak_kwh
FROM clean_meter_readings
GROUP BY ALL
