-- Per meter and year, the water-heater and AC circuit's energy, its peak-hour part and the peak percentage.
SELECT meter_id, year(reading_ts)::INTEGER AS year,
    coalesce(sum(sub_metering_3), 0) / 1000 AS sub3_kwh,
    coalesce(sum(sub_metering_3) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS sub3_peak_kwh,
    CASE WHEN coalesce(sum(sub_metering_3), 0) = 0 THEN NULL
        ELSE 100.0 * coalesce(sum(sub_metering_3) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0)
            / sum(sub_metering_3) END AS peak_pct
FROM clean_meter_readings
GROUP BY ALL
