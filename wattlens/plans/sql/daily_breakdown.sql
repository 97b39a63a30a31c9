-- The report's daily table for each resolvable request.
SELECT q.request_id, q.meter_id, d.day, d.total_kwh, d.peak_kwh, d.offpeak_kwh
FROM report_requests_resolved q JOIN report_days d ON d.meter_id = q.meter_id AND d.month = q.month
