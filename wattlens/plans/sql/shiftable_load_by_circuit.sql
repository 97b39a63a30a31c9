-- Per meter, year and circuit, peak-hour energy and the saving from shifting half of it off-peak.
WITH per_year AS (
    SELECT meter_id, year(reading_ts)::INTEGER AS year,
        coalesce(sum(sub_metering_1) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS kitchen,
        coalesce(sum(sub_metering_2) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS laundry,
        coalesce(sum(sub_metering_3) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS water_heater_ac
    FROM clean_meter_readings GROUP BY ALL
)
SELECT meter_id, year, c.circuit, c.peak_kwh, 0.5 * c.peak_kwh * (0.20 - 0.12) AS savings_50_eur
FROM per_year, LATERAL (VALUES ('kitchen', kitchen), ('laundry', laundry), ('water_heater_ac', water_heater_ac)) c(circuit, peak_kwh)
