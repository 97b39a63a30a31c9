-- The saving from shifting half the water-heater peak energy, for 2007, 2008 and 2009.
SELECT meter_id, year, 0.5 * sub3_peak_kwh * (0.20 - 0.12) AS savings_eur
FROM circuit_peak_share
WHERE year IN (2007, 2008, 2009)
