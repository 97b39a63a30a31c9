-- Per meter and measure, the number and percentage of current readings with a missing value.
WITH long AS (
    UNPIVOT (
        SELECT meter_id,
            count(*) AS total_rows,
            count(*) FILTER (WHERE global_active_power IS NULL) AS global_active_power,
            count(*) FILTER (WHERE global_reactive_power IS NULL) AS global_reactive_power,
            count(*) FILTER (WHERE voltage IS NULL) AS voltage,
            count(*) FILTER (WHERE global_intensity IS NULL) AS global_intensity,
            count(*) FILTER (WHERE sub_metering_1 IS NULL) AS sub_metering_1,
            count(*) FILTER (WHERE sub_metering_2 IS NULL) AS sub_metering_2,
            count(*) FILTER (WHERE sub_metering_3 IS NULL) AS sub_metering_3
        FROM current_readings GROUP BY meter_id
    )
    ON global_active_power, global_reactive_power, voltage, global_intensity, sub_metering_1, sub_metering_2, sub_metering_3
    INTO NAME "column" VALUE missing_rows
)
SELECT meter_id, "column", missing_rows::BIGINT AS missing_rows, 100.0 * missing_rows / total_rows AS missing_pct
FROM long
