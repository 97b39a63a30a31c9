-- Per meter and year (every year of the span), band energies and flat and time-of-use bills.
WITH per_year AS (
    SELECT meter_id, year(reading_ts)::INTEGER AS year,
        coalesce(sum(total_wh), 0) / 1000 AS kwh,
        coalesce(sum(total_wh) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) / 1000 AS peak_kwh,
        coalesce(sum(total_wh) FILTER (WHERE NOT (hour(reading_ts) >= 6 AND hour(reading_ts) < 22)), 0) / 1000 AS offpeak_kwh
    FROM clean_meter_readings GROUP BY ALL
),
years AS (
    SELECT meter_id, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM per_year GROUP BY meter_id
),
filled AS (
    SELECT y.meter_id, y.year, coalesce(p.kwh, 0.0) AS kwh, coalesce(p.peak_kwh, 0.0) AS peak_kwh,
        coalesce(p.offpeak_kwh, 0.0) AS offpeak_kwh
    FROM years y LEFT JOIN per_year p USING (meter_id, year)
)
SELECT *, kwh * 0.18 AS flat_bill_eur, peak_kwh * 0.20 + offpeak_kwh * 0.12 AS tou_bill_eur,
    (peak_kwh * 0.20 + offpeak_kwh * 0.12) - kwh * 0.18 AS tou_vs_flat_eur
FROM filled
