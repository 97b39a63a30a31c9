-- Summary statistics of the unmetered remainder per meter, quartiles exact with linear interpolation.
SELECT meter_id, count(unmetered_wh)::BIGINT AS n, avg(unmetered_wh) AS mean, stddev_samp(unmetered_wh) AS stddev,
    min(unmetered_wh) AS min,
    quantile_cont(unmetered_wh, 0.25) AS p25, quantile_cont(unmetered_wh, 0.5) AS p50,
    quantile_cont(unmetered_wh, 0.75) AS p75, max(unmetered_wh) AS max
FROM clean_meter_readings
GROUP BY meter_id
