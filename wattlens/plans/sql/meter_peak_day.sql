-- Per meter, the day with the most energy over the whole period (days without rows count as 0); earliest on ties.
WITH per_day AS (
    SELECT meter_id, reading_ts::DATE AS day, coalesce(sum(total_wh), 0) / 1000 AS kwh
    FROM clean_meter_readings GROUP BY ALL
)
SELECT meter_id, arg_min(day, (-kwh, day)) AS peak_day, max(kwh) AS peak_day_kwh
FROM per_day
GROUP BY meter_id
