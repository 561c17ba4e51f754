SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE trips))::INT AS column_count FROM trips
