SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
    trip_duration_mins, hour_of_day, zone, borough, service_zone
FROM located_trips
