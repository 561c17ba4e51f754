SELECT DISTINCT * EXCLUDE (file_month) FROM trips
