-- Daily pm25 summary per country over distinct stored readings and each station's current row.
WITH m AS (
  SELECT DISTINCT * FROM aq_measurements WHERE location_id IS NOT NULL AND date IS NOT NULL),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY location_id
             ORDER BY last_updated DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
                      city DESC NULLS LAST, sensor_type DESC NULLS LAST, longitude DESC NULLS LAST,
                      latitude DESC NULLS LAST) AS rn
    FROM locations WHERE location_id IS NOT NULL)
  WHERE rn = 1),
j AS (
  SELECT m.date, m.location_id, m.pm25, coalesce(c.country_name, cur.country) AS country
  FROM m JOIN cur ON cur.location_id = m.location_id
  LEFT JOIN countries c ON c.code = cur.country)
SELECT date, country, count(DISTINCT location_id) AS stations,
       count(pm25) FILTER (WHERE pm25 >= 0) AS readings,
       avg(pm25) FILTER (WHERE pm25 >= 0) AS pm25_avg,
       min(pm25) FILTER (WHERE pm25 >= 0) AS pm25_min,
       max(pm25) FILTER (WHERE pm25 >= 0) AS pm25_max
FROM j GROUP BY date, country
