SELECT CASE grouping(borough, zone, hour_of_day)
        WHEN 0 THEN 'borough_zone_hour' WHEN 1 THEN 'borough_zone' WHEN 2 THEN 'borough_hour'
        WHEN 3 THEN 'borough' WHEN 6 THEN 'hour' ELSE 'all' END AS grain,
    borough, zone, hour_of_day, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_duration_mins) AS avg_duration
FROM located_trips
GROUP BY ROLLUP (borough, zone), ROLLUP (hour_of_day)
HAVING count(*) > 0
