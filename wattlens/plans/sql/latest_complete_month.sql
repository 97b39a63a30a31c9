-- Each meter's latest month holding at least 25 days' worth of readings.
SELECT meter_id, max(month) AS month
FROM month_completeness
WHERE days_of_data >= 25
GROUP BY meter_id
