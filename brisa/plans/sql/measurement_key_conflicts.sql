-- Station-day keys of the stored table with two or more rows.
SELECT location_id, date, count(*) AS rows,
       count(DISTINCT (temperature, pressure, humidity, voc, um025, um003, um005, um050, um100,
                       pm1, pm10, um010, pm25)) AS distinct_rows
FROM aq_measurements
GROUP BY location_id, date
HAVING count(*) >= 2
