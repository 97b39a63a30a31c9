-- Total energy per meter and month with rows, kWh rounded half to even at 1 decimal.
SELECT meter_id, month, round_even(sum(round_even(total_wh * 3.6e6, 0)) / 3.6e8, 0) / 10 AS total_kwh
FROM clean_meter_readings
GROUP BY ALL
