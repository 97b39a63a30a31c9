-- One current reading per (meter_id, reading_ts): the latest delivery wins whole; NaN becomes NULL.
SELECT
    meter_id,
    reading_ts,
    CASE WHEN isnan(global_active_power) THEN NULL ELSE global_active_power END AS global_active_power,
    CASE WHEN isnan(global_reactive_power) THEN NULL ELSE global_reactive_power END AS global_reactive_power,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
    CASE WHEN isnan(global_intensity) THEN NULL ELSE global_intensity END AS global_intensity,
    CASE WHEN isnan(sub_metering_1) THEN NULL ELSE sub_metering_1 END AS sub_metering_1,
    CASE WHEN isnan(sub_metering_2) THEN NULL ELSE sub_metering_2 END AS sub_metering_2,
    CASE WHEN isnan(sub_metering_3) THEN NULL ELSE sub_metering_3 END AS sub_metering_3,
    received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC) AS delivery_rank
    FROM meter_readings
)
WHERE delivery_rank = 1
