-- Per meter and year, bills under the meter's own tariff; missing or unknown codes use TOU-STD.
WITH meter_tariff AS (
    SELECT m.meter_id, coalesce(t.tariff_code, 'TOU-STD') AS tariff_code
    FROM meters m LEFT JOIN tariffs t ON t.tariff_code = upper(trim(m.tariff_code))
),
priced AS (
    SELECT c.meter_id, year(c.reading_ts)::INTEGER AS year, t.*, c.total_wh,
        hour(c.reading_ts) >= t.peak_start_hour AND hour(c.reading_ts) < t.peak_end_hour AS is_peak
    FROM clean_meter_readings c JOIN meter_tariff mt USING (meter_id) JOIN tariffs t ON t.tariff_code = mt.tariff_code
)
SELECT meter_id, year, tariff_code,
    coalesce(sum(total_wh), 0) / 1000 AS kwh,
    coalesce(sum(total_wh) FILTER (WHERE is_peak), 0) / 1000 AS peak_kwh,
    coalesce(sum(total_wh) FILTER (WHERE NOT is_peak), 0) / 1000 AS offpeak_kwh,
    coalesce(sum(total_wh), 0) / 1000 * any_value(flat_rate) AS flat_bill_eur,
    coalesce(sum(total_wh) FILTER (WHERE is_peak), 0) / 1000 * any_value(peak_rate)
        + coalesce(sum(total_wh) FILTER (WHERE NOT is_peak), 0) / 1000 * any_value(offpeak_rate) AS tou_bill_eur
FROM priced
GROUP BY meter_id, year, tariff_code
