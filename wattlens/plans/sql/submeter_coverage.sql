-- Share of total energy the sub-meters capture per meter, and the unmetered complement.
SELECT meter_id,
    CASE WHEN coalesce(sum(total_wh), 0) = 0 THEN NULL ELSE 100.0 * sum(submeter_sum_wh) / sum(total_wh) END AS covered_pct,
    CASE WHEN coalesce(sum(total_wh), 0) = 0 THEN NULL ELSE 100.0 - 100.0 * sum(submeter_sum_wh) / sum(total_wh) END AS unmetered_pct
FROM clean_meter_readings
GROUP BY meter_id
