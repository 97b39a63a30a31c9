-- The report summary of every meter's latest complete month at the default rates.
SELECT l.meter_id, l.month, 0.20 AS peak_rate, 0.12 AS offpeak_rate,
    sum(d.total_kwh) AS total_kwh, sum(d.peak_kwh) AS peak_kwh, sum(d.offpeak_kwh) AS offpeak_kwh,
    avg(d.total_kwh) AS avg_daily_kwh, max(d.total_kwh) AS peak_day_kwh,
    arg_min(d.day, (-d.total_kwh, d.day)) AS peak_day,
    sum(d.peak_kwh) * 0.20 + sum(d.offpeak_kwh) * 0.12 AS total_cost_eur
FROM latest_complete_month l JOIN report_days d ON d.meter_id = l.meter_id AND d.month = l.month
GROUP BY l.meter_id, l.month
