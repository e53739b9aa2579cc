-- The stored fact table without exact duplicate rows.
SELECT DISTINCT * FROM aq_measurements
