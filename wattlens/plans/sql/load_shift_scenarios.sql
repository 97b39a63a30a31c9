-- Savings from shifting 0 to 100 percent of the water-heater circuit's peak energy off-peak.
SELECT meter_id, year, s.shift_pct, s.shift_pct / 100.0 * sub3_peak_kwh AS kwh_shifted,
    s.shift_pct / 100.0 * sub3_peak_kwh * (0.20 - 0.12) AS savings_eur
FROM circuit_peak_share, (VALUES (0), (10), (25), (50), (75), (100)) s(shift_pct)
