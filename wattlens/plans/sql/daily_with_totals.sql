-- The report's daily table with cost, plus one Total row per request.
WITH rows_ AS (
    SELECT q.request_id, d.day, strftime(d.day, '%Y-%m-%d') AS label, d.total_kwh, d.peak_kwh, d.offpeak_kwh,
        d.peak_kwh * q.peak_rate + d.offpeak_kwh * q.offpeak_rate AS cost_eur
    FROM report_requests_resolved q JOIN report_days d ON d.meter_id = q.meter_id AND d.month = q.month
)
SELECT * FROM rows_
UNION ALL
SELECT request_id, NULL::DATE, 'Total', sum(total_kwh), sum(peak_kwh), sum(offpeak_kwh), sum(cost_eur)
FROM rows_ GROUP BY request_id
