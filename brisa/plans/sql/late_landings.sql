-- Responses overtaken by a later fetch of the same station and endpoint that landed earlier.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, location_id, endpoint, fetched_at, landed_at FROM responses)
SELECT a.request_id, a.location_id, a.endpoint, a.fetched_at, a.landed_at,
       count(DISTINCT b.request_id) AS overtaken
FROM r a JOIN r b
  ON a.location_id = b.location_id AND a.endpoint = b.endpoint
 AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
GROUP BY a.request_id, a.location_id, a.endpoint, a.fetched_at, a.landed_at
