-- Mean active power per meter on weekdays and weekends, rounded half to even at 3 decimals from an exact fixed-point sum.
SELECT meter_id, CASE WHEN dayofweek(reading_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    round_even(sum(round_even(global_active_power * 1e9, 0)) / (count(global_active_power) * 1e6), 0) / 1000 AS avg_active_kw
FROM clean_meter_readings
GROUP BY ALL
