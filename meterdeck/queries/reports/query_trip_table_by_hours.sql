SELECT hour_of_day, pulocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(speed_mph) AS avg_speed
FROM clean_trips
WHERE hour_of_day BETWEEN 16 AND 19
GROUP BY hour_of_day, pulocationid
