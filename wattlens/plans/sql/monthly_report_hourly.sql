-- Mean active power by hour of day over each resolvable request's month, rounded half to even at 3 decimals.
SELECT q.request_id, hour(c.reading_ts)::INTEGER AS hour,
    round_even(sum(round_even(c.global_active_power * 1e9, 0)) / (count(c.global_active_power) * 1e6), 0) / 1000 AS avg_active_kw
FROM report_requests_resolved q JOIN clean_meter_readings c ON c.meter_id = q.meter_id AND c.month = q.month
GROUP BY ALL
