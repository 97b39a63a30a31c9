-- Mean active power per meter and hour of day, rounded half to even at 3 decimals from an exact fixed-point sum.
SELECT meter_id, hour(reading_ts)::INTEGER AS hour,
    round_even(sum(round_even(global_active_power * 1e9, 0)) / (count(global_active_power) * 1e6), 0) / 1000 AS avg_active_kw
FROM clean_meter_readings
GROUP BY ALL
