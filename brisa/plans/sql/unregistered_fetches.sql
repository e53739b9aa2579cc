-- Fetched station ids missing from the registry.
SELECT location_id, count(DISTINCT request_id) AS requests, max(fetched_at) AS last_fetch
FROM responses
WHERE location_id NOT IN (SELECT location_id FROM stations)
GROUP BY location_id
