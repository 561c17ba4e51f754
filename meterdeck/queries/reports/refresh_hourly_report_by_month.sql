SELECT as_of_month, hour_of_day, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_duration_mins) AS avg_duration
FROM clean_trips JOIN (SELECT DISTINCT file_month AS as_of_month FROM trips) ON file_month <= as_of_month
GROUP BY as_of_month, hour_of_day
