SELECT hour_of_day, passenger_count, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM clean_trips
GROUP BY hour_of_day, passenger_count
