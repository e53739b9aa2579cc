-- Stored country values that the lookup does not name.
SELECT lo.country, count(*) AS rows, count(DISTINCT lo.location_id) AS stations
FROM locations lo
WHERE lo.country IS NULL OR lo.country NOT IN (SELECT code FROM countries)
GROUP BY lo.country
