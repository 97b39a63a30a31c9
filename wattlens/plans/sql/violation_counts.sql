-- Rows breaking each physical range rule per meter, zero counts included.
SELECT meter_id, c.check_name AS "check", c.n::BIGINT AS "rows"
FROM (
    SELECT meter_id,
        count(*) FILTER (WHERE voltage_violation) AS v,
        count(*) FILTER (WHERE negative_power) AS p,
        count(*) FILTER (WHERE negative_submeter) AS s
    FROM clean_meter_readings GROUP BY meter_id
) t,
LATERAL (VALUES ('voltage_out_of_range', t.v), ('negative_active_power', t.p), ('negative_submetering', t.s)) c(check_name, n)
