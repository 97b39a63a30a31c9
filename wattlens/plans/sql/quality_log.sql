-- The data-quality log: three issues per meter with counts, shares and the decision taken.
WITH counts AS (
    SELECT c.meter_id, count(*) AS total_rows,
        count(*) FILTER (WHERE voltage_violation OR negative_power OR negative_submeter) AS impossible,
        count(*) FILTER (WHERE negative_unmetered) AS reconciliation
    FROM clean_meter_readings c GROUP BY c.meter_id
),
missing AS (
    SELECT meter_id, count(*) FILTER (WHERE global_active_power IS NULL) AS missing FROM current_readings GROUP BY meter_id
)
SELECT meter_id, e.issue, e.n::BIGINT AS affected_rows, 100.0 * e.n / total_rows AS affected_pct, e.decision
FROM counts JOIN missing USING (meter_id),
LATERAL (VALUES
    ('missing readings', missing, 'interpolate gaps of at most 15 rows; leave longer gaps missing'),
    ('impossible values', impossible, 'flag, do not drop'),
    ('sub-metering reconciliation', reconciliation, 'flag, do not drop')
) e(issue, n, decision)
