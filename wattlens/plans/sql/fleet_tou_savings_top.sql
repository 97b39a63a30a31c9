-- The 20 meters saving most over the whole period with time-of-use instead of flat; ties to the smaller id.
-- The saving per year, flat minus time-of-use, is written per band so that equal rates give exactly zero.
WITH per_meter AS (
    SELECT b.meter_id, b.tariff_code,
        sum(b.peak_kwh * (t.flat_rate - t.peak_rate) + b.offpeak_kwh * (t.flat_rate - t.offpeak_rate)) AS saving_eur
    FROM fleet_tariff_bills b JOIN tariffs t USING (tariff_code)
    GROUP BY b.meter_id, b.tariff_code
)
SELECT meter_id, tariff_code, saving_eur, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY saving_eur DESC, meter_id) AS rank FROM per_meter)
WHERE rank <= 20
