-- The 15 days with the most readings without active power per meter; ties go to the earlier day.
WITH per_day AS (
    SELECT meter_id, reading_ts::DATE AS day, count(*) FILTER (WHERE global_active_power IS NULL)::BIGINT AS missing
    FROM current_readings GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY missing DESC, day) AS rank
    FROM per_day WHERE missing > 0
)
SELECT meter_id, day, missing, rank::INTEGER AS rank FROM ranked WHERE rank <= 15
