-- Per meter and month, every day from the first to the last day with rows: total, peak (06-22) and
-- off-peak kWh, each rounded half to even at 3 decimals from exact fixed-point sums (micro-Wh).
WITH per_day AS (
    SELECT meter_id, month, reading_ts::DATE AS day,
        coalesce(sum(round_even(total_wh * 3.6e6, 0)), 0) AS total_uwh,
        coalesce(sum(round_even(total_wh * 3.6e6, 0)) FILTER (WHERE hour(reading_ts) >= 6 AND hour(reading_ts) < 22), 0) AS peak_uwh,
        coalesce(sum(round_even(total_wh * 3.6e6, 0)) FILTER (WHERE NOT (hour(reading_ts) >= 6 AND hour(reading_ts) < 22)), 0) AS offpeak_uwh
    FROM clean_meter_readings GROUP BY ALL
),
span AS (
    SELECT meter_id, month, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM per_day GROUP BY meter_id, month
)
SELECT s.meter_id, s.month, s.day,
    round_even(coalesce(p.total_uwh, 0) / 3.6e6, 0) / 1000 AS total_kwh,
    round_even(coalesce(p.peak_uwh, 0) / 3.6e6, 0) / 1000 AS peak_kwh,
    round_even(coalesce(p.offpeak_uwh, 0) / 3.6e6, 0) / 1000 AS offpeak_kwh
FROM span s LEFT JOIN per_day p USING (meter_id, month, day)
