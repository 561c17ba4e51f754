SELECT file_month, hour_of_day, count(*) AS trip_count, sum(fare_amount) AS fare_sum,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean_trips
GROUP BY file_month, hour_of_day
