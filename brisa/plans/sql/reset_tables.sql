-- Row counts after recreating every table empty.
SELECT * FROM (VALUES ('locations', 0), ('locations_stg', 0), ('aq_measurements', 0),
                      ('aq_measurements_stg', 0)) AS t(table_name, row_count)
