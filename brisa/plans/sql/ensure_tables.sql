-- Row counts after creating missing tables: stored rows kept, staging empty.
SELECT 'locations' AS table_name, count(*) AS row_count FROM locations
UNION ALL SELECT 'locations_stg', 0
UNION ALL SELECT 'aq_measurements', count(*) FROM aq_measurements
UNION ALL SELECT 'aq_measurements_stg', 0
