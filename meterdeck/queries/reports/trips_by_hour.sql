SELECT hour_of_day, count(*) AS trip_count,
    round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance,
    round(avg(trip_duration_mins)::DECIMAL(18, 9), 2)::DOUBLE AS avg_duration
FROM clean_trips
GROUP BY hour_of_day
