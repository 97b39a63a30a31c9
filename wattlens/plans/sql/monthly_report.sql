-- The monthly report summary of each resolvable request, from its rounded daily table.
SELECT q.request_id, q.meter_id, q.month, q.peak_rate, q.offpeak_rate,
    sum(d.total_kwh) AS total_kwh, sum(d.peak_kwh) AS peak_kwh, sum(d.offpeak_kwh) AS offpeak_kwh,
    avg(d.total_kwh) AS avg_daily_kwh, max(d.total_kwh) AS peak_day_kwh,
    arg_min(d.day, (-d.total_kwh, d.day)) AS peak_day,
    sum(d.peak_kwh) * q.peak_rate + sum(d.offpeak_kwh) * q.offpeak_rate AS total_cost_eur
FROM report_requests_resolved q JOIN report_days d ON d.meter_id = q.meter_id AND d.month = q.month
GROUP BY q.request_id, q.meter_id, q.month, q.peak_rate, q.offpeak_rate
