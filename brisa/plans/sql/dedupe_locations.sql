-- One current row per station: latest last_updated, then the greatest row.
SELECT location_id, name, country, city, sensor_type, longitude, latitude, last_updated
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location_id
           ORDER BY last_updated DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
                    city DESC NULLS LAST, sensor_type DESC NULLS LAST, longitude DESC NULLS LAST,
                    latitude DESC NULLS LAST) AS rn
  FROM locations WHERE location_id IS NOT NULL)
WHERE rn = 1
