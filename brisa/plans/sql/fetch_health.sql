-- Fetch outcomes per station and endpoint, each request counted once.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM responses)
SELECT location_id, endpoint,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS network_errors,
       CAST(sum(attempts) AS BIGINT) AS attempts,
       min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch
FROM r GROUP BY location_id, endpoint
