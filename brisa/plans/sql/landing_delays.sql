-- Landing delay per UTC day of fetch and endpoint, each request counted once.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, endpoint, fetched_at, landed_at FROM responses),
d AS (SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM r)
SELECT CAST(fetched_at AS DATE) AS date, endpoint, count(*) AS responses,
       count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2
