-- Clean readings: short-gap repair over each meter's whole series, validation flags, derived energy.
-- Rows are numbered per meter (g); a NULL run's length and a row's position in its own run come from the
-- row numbers of the nearest non-null neighbours.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts) AS g,
        count(*) OVER (PARTITION BY meter_id) AS total_rows
    FROM current_readings
),
neighbours AS (
    SELECT *,
        max(CASE WHEN global_active_power IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_global_active_power,
        last_value(CASE WHEN global_active_power IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_global_active_power,
        last_value(global_active_power IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_global_active_power,
        min(CASE WHEN global_active_power IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_global_active_power,
        first_value(CASE WHEN global_active_power IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_global_active_power,
        first_value(global_active_power IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_global_active_power,
        max(CASE WHEN global_reactive_power IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_global_reactive_power,
        last_value(CASE WHEN global_reactive_power IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_global_reactive_power,
        last_value(global_reactive_power IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_global_reactive_power,
        min(CASE WHEN global_reactive_power IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_global_reactive_power,
        first_value(CASE WHEN global_reactive_power IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_global_reactive_power,
        first_value(global_reactive_power IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_global_reactive_power,
        max(CASE WHEN voltage IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_voltage,
        last_value(CASE WHEN voltage IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_voltage,
        last_value(voltage IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_voltage,
        min(CASE WHEN voltage IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_voltage,
        first_value(CASE WHEN voltage IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_voltage,
        first_value(voltage IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_voltage,
        max(CASE WHEN global_intensity IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_global_intensity,
        last_value(CASE WHEN global_intensity IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_global_intensity,
        last_value(global_intensity IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_global_intensity,
        min(CASE WHEN global_intensity IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_global_intensity,
        first_value(CASE WHEN global_intensity IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_global_intensity,
        first_value(global_intensity IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_global_intensity,
        max(CASE WHEN sub_metering_1 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_sub_metering_1,
        last_value(CASE WHEN sub_metering_1 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_sub_metering_1,
        last_value(sub_metering_1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_sub_metering_1,
        min(CASE WHEN sub_metering_1 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_sub_metering_1,
        first_value(CASE WHEN sub_metering_1 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_sub_metering_1,
        first_value(sub_metering_1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_sub_metering_1,
        max(CASE WHEN sub_metering_2 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_sub_metering_2,
        last_value(CASE WHEN sub_metering_2 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_sub_metering_2,
        last_value(sub_metering_2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_sub_metering_2,
        min(CASE WHEN sub_metering_2 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_sub_metering_2,
        first_value(CASE WHEN sub_metering_2 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_sub_metering_2,
        first_value(sub_metering_2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_sub_metering_2,
        max(CASE WHEN sub_metering_3 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pg_sub_metering_3,
        last_value(CASE WHEN sub_metering_3 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_sub_metering_3,
        last_value(sub_metering_3 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_sub_metering_3,
        min(CASE WHEN sub_metering_3 IS NOT NULL THEN g END) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ng_sub_metering_3,
        first_value(CASE WHEN sub_metering_3 IS NOT NULL THEN reading_ts END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_sub_metering_3,
        first_value(sub_metering_3 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_sub_metering_3
    FROM numbered
),
runs AS (
    SELECT *,
        CASE WHEN global_active_power IS NULL
            THEN coalesce(ng_global_active_power, total_rows + 1) - coalesce(pg_global_active_power, 0) - 1
        END AS gap_rows
    FROM neighbours
),
filled AS (
    SELECT meter_id, reading_ts,
        CASE
            WHEN global_active_power IS NULL AND gap_rows <= 15 AND g - coalesce(pg_global_active_power, 0) <= 15 THEN
                CASE
                    WHEN pv_global_active_power IS NULL THEN NULL
                    WHEN nv_global_active_power IS NULL THEN pv_global_active_power
                    ELSE pv_global_active_power + (nv_global_active_power - pv_global_active_power)
                        * ((epoch_us(reading_ts) - epoch_us(pt_global_active_power))::DOUBLE / (epoch_us(nt_global_active_power) - epoch_us(pt_global_active_power))::DOUBLE)
                END
            ELSE global_active_power
        END AS global_active_power,
        CASE
            WHEN global_reactive_power IS NULL AND gap_rows <= 15 AND g - coalesce(pg_global_reactive_power, 0) <= 15 THEN
                CASE
                    WHEN pv_global_reactive_power IS NULL THEN NULL
                    WHEN nv_global_reactive_power IS NULL THEN pv_global_reactive_power
                    ELSE pv_global_reactive_power + (nv_global_reactive_power - pv_global_reactive_power)
                        * ((epoch_us(reading_ts) - epoch_us(pt_global_reactive_power))::DOUBLE / (epoch_us(nt_global_reactive_power) - epoch_us(pt_global_reactive_power))::DOUBLE)
                END
            ELSE global_reactive_power
        END AS global_reactive_power,
        CASE
            WHEN voltage IS NULL AND gap_rows <= 15 AND g - coalesce(pg_voltage, 0) <= 15 THEN
                CASE
                    WHEN pv_voltage IS NULL THEN NULL
                    WHEN nv_voltage IS NULL THEN pv_voltage
                    ELSE pv_voltage + (nv_voltage - pv_voltage)
                        * ((epoch_us(reading_ts) - epoch_us(pt_voltage))::DOUBLE / (epoch_us(nt_voltage) - epoch_us(pt_voltage))::DOUBLE)
                END
            ELSE voltage
        END AS voltage,
        CASE
            WHEN global_intensity IS NULL AND gap_rows <= 15 AND g - coalesce(pg_global_intensity, 0) <= 15 THEN
                CASE
                    WHEN pv_global_intensity IS NULL THEN NULL
                    WHEN nv_global_intensity IS NULL THEN pv_global_intensity
                    ELSE pv_global_intensity + (nv_global_intensity - pv_global_intensity)
                        * ((epoch_us(reading_ts) - epoch_us(pt_global_intensity))::DOUBLE / (epoch_us(nt_global_intensity) - epoch_us(pt_global_intensity))::DOUBLE)
                END
            ELSE global_intensity
        END AS global_intensity,
        CASE
            WHEN sub_metering_1 IS NULL AND gap_rows <= 15 AND g - coalesce(pg_sub_metering_1, 0) <= 15 THEN
                CASE
                    WHEN pv_sub_metering_1 IS NULL THEN NULL
                    WHEN nv_sub_metering_1 IS NULL THEN pv_sub_metering_1
                    ELSE pv_sub_metering_1 + (nv_sub_metering_1 - pv_sub_metering_1)
                        * ((epoch_us(reading_ts) - epoch_us(pt_sub_metering_1))::DOUBLE / (epoch_us(nt_sub_metering_1) - epoch_us(pt_sub_metering_1))::DOUBLE)
                END
            ELSE sub_metering_1
        END AS sub_metering_1,
        CASE
            WHEN sub_metering_2 IS NULL AND gap_rows <= 15 AND g - coalesce(pg_sub_metering_2, 0) <= 15 THEN
                CASE
                    WHEN pv_sub_metering_2 IS NULL THEN NULL
                    WHEN nv_sub_metering_2 IS NULL THEN pv_sub_metering_2
                    ELSE pv_sub_metering_2 + (nv_sub_metering_2 - pv_sub_metering_2)
                        * ((epoch_us(reading_ts) - epoch_us(pt_sub_metering_2))::DOUBLE / (epoch_us(nt_sub_metering_2) - epoch_us(pt_sub_metering_2))::DOUBLE)
                END
            ELSE sub_metering_2
        END AS sub_metering_2,
        CASE
            WHEN sub_metering_3 IS NULL AND gap_rows <= 15 AND g - coalesce(pg_sub_metering_3, 0) <= 15 THEN
                CASE
                    WHEN pv_sub_metering_3 IS NULL THEN NULL
                    WHEN nv_sub_metering_3 IS NULL THEN pv_sub_metering_3
                    ELSE pv_sub_metering_3 + (nv_sub_metering_3 - pv_sub_metering_3)
                        * ((epoch_us(reading_ts) - epoch_us(pt_sub_metering_3))::DOUBLE / (epoch_us(nt_sub_metering_3) - epoch_us(pt_sub_metering_3))::DOUBLE)
                END
            ELSE sub_metering_3
        END AS sub_metering_3,
        global_active_power IS NULL AS was_null
    FROM runs
),
energy AS (
    SELECT f.*,
        f.global_active_power * m.interval_seconds / 3.6 AS total_wh,
        f.sub_metering_1 + f.sub_metering_2 + f.sub_metering_3 AS submeter_sum_wh
    FROM filled f LEFT JOIN meters m USING (meter_id)
)
SELECT
    meter_id, reading_ts,
    global_active_power, global_reactive_power, voltage, global_intensity,
    sub_metering_1, sub_metering_2, sub_metering_3,
    total_wh, submeter_sum_wh, total_wh - submeter_sum_wh AS unmetered_wh,
    coalesce(voltage < 200 OR voltage > 260, false) AS voltage_violation,
    coalesce(global_active_power < 0, false) AS negative_power,
    coalesce(sub_metering_1 < 0 OR sub_metering_2 < 0 OR sub_metering_3 < 0, false) AS negative_submeter,
    coalesce(total_wh - submeter_sum_wh < 0, false) AS negative_unmetered,
    was_null AND global_active_power IS NOT NULL AS was_filled,
    strftime(reading_ts, '%Y-%m') AS month
FROM energy
