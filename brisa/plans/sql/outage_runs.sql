-- Runs of consecutive failed fetches per station and endpoint (gaps and islands).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, location_id, endpoint, fetched_at, status FROM responses),
o AS (
  SELECT *, coalesce(status = 200, false) AS ok,
         row_number() OVER (PARTITION BY location_id, endpoint ORDER BY fetched_at, request_id) AS rn,
         row_number() OVER (PARTITION BY location_id, endpoint, coalesce(status = 200, false)
                            ORDER BY fetched_at, request_id) AS rk
  FROM r)
SELECT location_id, endpoint, arg_min(request_id, rn) AS first_request_id,
       min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures
FROM o WHERE NOT ok
GROUP BY location_id, endpoint, rn - rk
