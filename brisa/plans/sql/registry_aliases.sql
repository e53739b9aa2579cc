-- Stations listed under more than one label.
SELECT location_id, count(*) AS labels, string_agg(label, ',' ORDER BY label) AS label_list
FROM stations GROUP BY location_id HAVING count(*) >= 2
