-- Requests landed more than once.
SELECT request_id, count(*) AS copies FROM responses GROUP BY request_id HAVING count(*) > 1
