-- A clustered rewrite keeps every stored row.
SELECT * FROM aq_measurements
