-- Readings without active power per meter before (current readings) and after gap repair (clean readings).
SELECT b.meter_id, b.missing_before, a.missing_after
FROM (SELECT meter_id, count(*) FILTER (WHERE global_active_power IS NULL)::BIGINT AS missing_before
      FROM current_readings GROUP BY meter_id) b
JOIN (SELECT meter_id, count(*) FILTER (WHERE global_active_power IS NULL)::BIGINT AS missing_after
      FROM clean_meter_readings GROUP BY meter_id) a USING (meter_id)
