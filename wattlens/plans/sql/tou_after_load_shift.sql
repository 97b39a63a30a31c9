-- Whether time-of-use beats the flat bill after shifting half the water-heater peak energy.
SELECT b.meter_id, b.year, b.flat_bill_eur, b.tou_bill_eur,
    b.tou_bill_eur - 0.5 * coalesce(c.sub3_peak_kwh, 0) * (0.20 - 0.12) AS tou_after_shift_eur,
    b.tou_bill_eur - 0.5 * coalesce(c.sub3_peak_kwh, 0) * (0.20 - 0.12) < b.flat_bill_eur AS cheaper_after_shift
FROM annual_bills b LEFT JOIN circuit_peak_share c USING (meter_id, year)
