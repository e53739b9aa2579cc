-- Stored station rows with the country code replaced by its display name.
SELECT lo.location_id, lo.name, coalesce(c.country_name, lo.country) AS country, lo.city,
       lo.sensor_type, lo.longitude, lo.latitude, lo.last_updated
FROM locations lo LEFT JOIN countries c ON c.code = lo.country
