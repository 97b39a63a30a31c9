-- Energy per view and day, every day from the first to the last selected day.
WITH per_day AS (
    SELECT view_id, reading_ts::DATE AS day, coalesce(sum(total_wh), 0) / 1000 AS kwh FROM dashboard_selection GROUP BY ALL
),
span AS (
    SELECT view_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM per_day GROUP BY view_id
)
SELECT s.view_id, s.day, coalesce(p.kwh, 0.0) AS kwh FROM span s LEFT JOIN per_day p USING (view_id, day)
