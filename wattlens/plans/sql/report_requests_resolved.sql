-- Report requests resolved to a meter month and rates; unresolvable requests are left out.
SELECT request_id, meter_id, month, peak_rate, offpeak_rate
FROM (
    SELECT r.request_id, r.meter_id,
        CASE
            WHEN r.month IS NULL THEN l.month
            WHEN regexp_full_match(trim(r.month), '[0-9]{4}-[0-9]{1,2}')
                AND CAST(split_part(trim(r.month), '-', 2) AS INTEGER) BETWEEN 1 AND 12
            THEN split_part(trim(r.month), '-', 1) || '-' || lpad(split_part(trim(r.month), '-', 2), 2, '0')
        END AS month,
        coalesce(r.peak_rate, 0.20) AS peak_rate,
        coalesce(r.offpeak_rate, 0.12) AS offpeak_rate
    FROM report_requests r LEFT JOIN latest_complete_month l USING (meter_id)
)
WHERE month IS NOT NULL
