-- Stored readings without any stored station row.
SELECT m.* FROM aq_measurements m
WHERE m.location_id IS NULL
   OR m.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
