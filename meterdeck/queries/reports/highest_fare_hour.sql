SELECT hour_of_day, round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare, count(*) AS trip_count
FROM clean_trips
GROUP BY hour_of_day
ORDER BY avg_fare DESC, hour_of_day
LIMIT 1
