-- Clean rows of each saved dashboard view: its meter, days in its inclusive range (2008 when an end is open).
SELECT v.view_id, v.peak_rate, v.offpeak_rate,
    hour(c.reading_ts) >= v.peak_start_hour AND hour(c.reading_ts) < v.peak_end_hour AS is_peak, c.*
FROM dashboard_views v
JOIN clean_meter_readings c ON c.meter_id = v.meter_id
    AND c.reading_ts::DATE >= CASE WHEN v.start_date IS NULL OR v.end_date IS NULL THEN DATE '2008-01-01' ELSE v.start_date END
    AND c.reading_ts::DATE <= CASE WHEN v.start_date IS NULL OR v.end_date IS NULL THEN DATE '2008-12-31' ELSE v.end_date END
