-- Export lines split into trimmed fields, with the checks of the line rules.
WITH lines AS (
    SELECT l.file_id, l.line_no, f.meter_id, l.line,
        list_transform(string_split(regexp_replace(l.line, '\r$', ''), ';'), lambda x: trim(x, E' \t\n\r\f\x0B')) AS fields,
        trim(regexp_replace(l.line, '\r$', ''), E' \t\n\r\f\x0B') = '' AS blank
    FROM export_lines l LEFT JOIN export_files f USING (file_id)
),
checked AS (
    SELECT *, len(fields) = 9 AS count_ok,
        regexp_full_match(fields[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND try_strptime(fields[1], '%d/%m/%Y') IS NOT NULL AS date_ok,
        regexp_full_match(fields[2], '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            AND TRY_CAST(split_part(fields[2], ':', 1) AS INTEGER) BETWEEN 0 AND 23
            AND TRY_CAST(split_part(fields[2], ':', 2) AS INTEGER) BETWEEN 0 AND 59
            AND TRY_CAST(split_part(fields[2], ':', 3) AS INTEGER) BETWEEN 0 AND 59 AS time_ok,
        len(list_filter(fields[3:9], lambda x: NOT (x = '' OR x = '?' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))) = 0 AS numbers_ok
    FROM lines
    WHERE line_no <> 0 AND NOT blank
)
SELECT *,
    CASE WHEN NOT count_ok THEN 'wrong field count' WHEN NOT date_ok THEN 'bad date'
         WHEN NOT time_ok THEN 'bad time' WHEN NOT numbers_ok THEN 'non-numeric measure' END AS reason
FROM checked
