-- Every meter's bills under every tariff, before and after moving half the water-heater peak energy.
WITH own AS (
    SELECT m.meter_id, coalesce(t.tariff_code, 'TOU-STD') AS own_code
    FROM meters m LEFT JOIN tariffs t ON t.tariff_code = upper(trim(m.tariff_code))
),
split AS (
    SELECT c.meter_id, t.tariff_code, t.flat_rate, t.peak_rate, t.offpeak_rate,
        t.peak_start_hour <= 0 AND t.peak_end_hour >= 24 AS all_peak, c.total_wh, c.sub_metering_3,
        hour(c.reading_ts) >= t.peak_start_hour AND hour(c.reading_ts) < t.peak_end_hour AS is_peak
    FROM clean_meter_readings c, tariffs t
),
bills AS (
    SELECT meter_id, tariff_code,
        coalesce(sum(total_wh), 0) / 1000 * any_value(flat_rate) AS flat_bill_eur,
        coalesce(sum(total_wh) FILTER (WHERE is_peak), 0) / 1000 * any_value(peak_rate)
            + coalesce(sum(total_wh) FILTER (WHERE NOT is_peak), 0) / 1000 * any_value(offpeak_rate) AS tou_bill_eur,
        CASE WHEN any_value(all_peak) THEN 0 ELSE 0.5 * coalesce(sum(sub_metering_3) FILTER (WHERE is_peak), 0) / 1000
            * (any_value(peak_rate) - any_value(offpeak_rate)) END AS moved
    FROM split GROUP BY ALL
)
SELECT b.meter_id, b.tariff_code, b.tariff_code = own_code AS is_own, b.flat_bill_eur, b.tou_bill_eur,
    b.tou_bill_eur - b.moved AS shifted_bill_eur,
    round_even(least(o.flat_bill_eur, o.tou_bill_eur) - least(b.flat_bill_eur, b.tou_bill_eur, b.tou_bill_eur - b.moved), 2) AS saving_eur
FROM bills b JOIN own USING (meter_id) JOIN bills o ON o.meter_id = b.meter_id AND o.tariff_code = own_code
