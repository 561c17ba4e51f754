SELECT 'trips' AS source_table, * FROM trips
UNION ALL BY NAME
SELECT 'resent_trips' AS source_table, * FROM resent_trips
