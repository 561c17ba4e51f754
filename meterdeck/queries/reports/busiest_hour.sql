SELECT hour_of_day, count(*) AS trip_count
FROM clean_trips
GROUP BY hour_of_day
ORDER BY trip_count DESC, hour_of_day
LIMIT 1
