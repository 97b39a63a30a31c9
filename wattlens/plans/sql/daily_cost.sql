-- Cost of each report day from its rounded peak and off-peak energy at the request's rates.
SELECT q.request_id, d.day, d.peak_kwh * q.peak_rate + d.offpeak_kwh * q.offpeak_rate AS cost_eur
FROM report_requests_resolved q JOIN report_days d ON d.meter_id = q.meter_id AND d.month = q.month
