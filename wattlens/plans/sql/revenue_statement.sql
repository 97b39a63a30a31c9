-- Energy and bills per year, region and tariff, with subtotals per region and year and a grand total.
SELECT CASE grouping(year, region, tariff_code) WHEN 0 THEN 'tariff' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year, region, tariff_code, count(DISTINCT meter_id)::BIGINT AS meters,
    sum(kwh) AS kwh, sum(flat_bill_eur) AS flat_bill_eur, sum(tou_bill_eur) AS tou_bill_eur
FROM (
    SELECT b.*, lower(nfc_normalize(trim(m.region))) AS region
    FROM fleet_tariff_bills b LEFT JOIN meters m USING (meter_id)
)
GROUP BY GROUPING SETS ((year, region, tariff_code), (year, region), (year), ())
HAVING count(*) > 0
