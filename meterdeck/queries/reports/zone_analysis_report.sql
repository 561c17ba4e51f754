SELECT 'top_zones' AS report, (row_number() OVER (ORDER BY count(*) DESC, zone, borough))::INT AS position,
    zone, borough, count(*) AS trip_count
FROM located_trips
GROUP BY zone, borough
QUALIFY position <= 10
UNION ALL
SELECT 'boroughs', (row_number() OVER (ORDER BY count(*) DESC, borough))::INT, NULL, borough, count(*)
FROM located_trips
GROUP BY borough
