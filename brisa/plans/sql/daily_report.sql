-- Report rows of 2024-03-05: each stored reading of the day paired with every
-- stored row of its station, country shown by name when the code is known.
SELECT coalesce(c.country_name, lo.country) AS country,
       m.humidity AS Humidity, m.pm10 AS PM10, m.pm25 AS PM25, m.pm1 AS PM1
FROM aq_measurements m
JOIN locations lo ON lo.location_id = m.location_id
LEFT JOIN countries c ON c.code = lo.country
WHERE m.date = DATE '2024-03-05'
