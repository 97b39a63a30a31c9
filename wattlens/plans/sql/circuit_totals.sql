-- Energy of each circuit and of the unmetered rest per meter, kWh rounded half to even at 1 decimal.
SELECT meter_id,
    round_even(sum(round_even(sub_metering_1 * 3.6e6, 0)) / 3.6e8, 0) / 10 AS kitchen_kwh,
    round_even(sum(round_even(sub_metering_2 * 3.6e6, 0)) / 3.6e8, 0) / 10 AS laundry_kwh,
    round_even(sum(round_even(sub_metering_3 * 3.6e6, 0)) / 3.6e8, 0) / 10 AS water_heater_ac_kwh,
    round_even(sum(round_even(unmetered_wh * 3.6e6, 0)) / 3.6e8, 0) / 10 AS unmetered_kwh
FROM clean_meter_readings
GROUP BY meter_id
