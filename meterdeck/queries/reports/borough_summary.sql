SELECT borough, count(*) AS trip_count,
    round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance
FROM located_trips
GROUP BY borough
