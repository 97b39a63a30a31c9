-- Each circuit's energy and its share of the four-way total per view.
WITH sums AS (
    SELECT v.view_id,
        coalesce(sum(s.sub_metering_1), 0) / 1000 AS kitchen, coalesce(sum(s.sub_metering_2), 0) / 1000 AS laundry,
        coalesce(sum(s.sub_metering_3), 0) / 1000 AS water_heater_ac, coalesce(sum(s.unmetered_wh), 0) / 1000 AS unmetered
    FROM dashboard_views v LEFT JOIN dashboard_selection s USING (view_id) GROUP BY v.view_id
),
long AS (
    SELECT view_id, kitchen + laundry + water_heater_ac + unmetered AS total, c.circuit, c.kwh
    FROM sums, LATERAL (VALUES ('kitchen', kitchen), ('laundry', laundry),
        ('water_heater_ac', water_heater_ac), ('unmetered', unmetered)) c(circuit, kwh)
)
SELECT view_id, circuit, kwh, CASE WHEN total = 0 THEN NULL ELSE 100.0 * kwh / total END AS pct FROM long
