-- Request URL of both endpoints for every registry row.
SELECT s.label, s.location_id, e.endpoint,
       'https://api.example.org/v2/' || e.endpoint || '/' || CAST(s.location_id AS VARCHAR) AS url
FROM stations s CROSS JOIN (VALUES ('locations'), ('latest')) AS e(endpoint)
