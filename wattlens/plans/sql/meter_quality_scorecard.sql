-- One data-quality scorecard row per meter.
WITH cur AS (
    SELECT meter_id, count(*) AS total_rows, count(*) FILTER (WHERE global_active_power IS NULL) AS missing_before
    FROM current_readings GROUP BY meter_id
),
cln AS (
    SELECT meter_id, count(*) FILTER (WHERE global_active_power IS NULL) AS missing_after,
        count(*) FILTER (WHERE voltage_violation OR negative_power OR negative_submeter) AS violation_rows,
        count(*) FILTER (WHERE negative_unmetered) AS negative_unmetered_rows
    FROM clean_meter_readings GROUP BY meter_id
),
corr AS (
    SELECT meter_id, count(*) AS corrected_times
    FROM (SELECT meter_id, reading_ts FROM meter_readings GROUP BY ALL HAVING count(DISTINCT received_at) >= 2)
    GROUP BY meter_id
),
complete AS (
    SELECT meter_id, count(*) FILTER (WHERE days_of_data >= 25) AS complete_months FROM month_completeness GROUP BY meter_id
)
SELECT cur.meter_id, cur.total_rows::BIGINT AS rows, cur.missing_before::BIGINT AS missing_before,
    cln.missing_after::BIGINT AS missing_after, cln.violation_rows::BIGINT AS violation_rows,
    cln.negative_unmetered_rows::BIGINT AS negative_unmetered_rows,
    coalesce(corr.corrected_times, 0)::BIGINT AS corrected_times,
    coalesce(complete.complete_months, 0)::BIGINT AS complete_months,
    100.0 * cur.missing_before / cur.total_rows AS missing_pct
FROM cur JOIN cln USING (meter_id) LEFT JOIN corr USING (meter_id) LEFT JOIN complete USING (meter_id)
