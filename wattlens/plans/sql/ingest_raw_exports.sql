-- Typed readings from every accepted export line.
SELECT file_id, line_no, meter_id,
    make_timestamp(CAST(split_part(fields[1], '/', 3) AS BIGINT), CAST(split_part(fields[1], '/', 2) AS BIGINT),
        CAST(split_part(fields[1], '/', 1) AS BIGINT), CAST(split_part(fields[2], ':', 1) AS BIGINT),
        CAST(split_part(fields[2], ':', 2) AS BIGINT), CAST(split_part(fields[2], ':', 3) AS DOUBLE)) AS reading_ts,
    CAST(nullif(nullif(fields[3], '?'), '') AS DOUBLE) AS global_active_power,
    CAST(nullif(nullif(fields[4], '?'), '') AS DOUBLE) AS global_reactive_power,
    CAST(nullif(nullif(fields[5], '?'), '') AS DOUBLE) AS voltage,
    CAST(nullif(nullif(fields[6], '?'), '') AS DOUBLE) AS global_intensity,
    CAST(nullif(nullif(fields[7], '?'), '') AS DOUBLE) AS sub_metering_1,
    CAST(nullif(nullif(fields[8], '?'), '') AS DOUBLE) AS sub_metering_2,
    CAST(nullif(nullif(fields[9], '?'), '') AS DOUBLE) AS sub_metering_3
FROM export_lines_parsed
WHERE reason IS NULL
