-- Headline figures per view: readings, energy, cost, peak day and peak-energy share.
WITH totals AS (
    SELECT view_id, count(*) AS readings, coalesce(sum(total_wh), 0) / 1000 AS total_kwh,
        coalesce(sum(total_wh) FILTER (WHERE is_peak), 0) / 1000 AS peak_kwh
    FROM dashboard_selection GROUP BY view_id
),
peak AS (
    SELECT view_id, arg_min(day, (-kwh, day)) AS peak_day, max(kwh) AS peak_day_kwh
    FROM dashboard_daily_energy GROUP BY view_id
)
SELECT v.view_id, v.meter_id, coalesce(t.readings, 0)::BIGINT AS readings,
    coalesce(t.total_kwh, 0.0) AS total_kwh, coalesce(t.peak_kwh, 0.0) AS peak_kwh,
    coalesce(t.peak_kwh, 0.0) * v.peak_rate + (coalesce(t.total_kwh, 0.0) - coalesce(t.peak_kwh, 0.0)) * v.offpeak_rate AS cost_eur,
    p.peak_day, p.peak_day_kwh,
    CASE WHEN coalesce(t.total_kwh, 0.0) = 0 THEN 0.0 ELSE t.peak_kwh / t.total_kwh END AS peak_share
FROM dashboard_views v LEFT JOIN totals t USING (view_id) LEFT JOIN peak p USING (view_id)
