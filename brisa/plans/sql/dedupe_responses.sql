-- The landing table with every request once.
SELECT DISTINCT * FROM responses
