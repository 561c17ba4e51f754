SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid, dolocationid,
    fare_amount, tip_amount, total_amount, trip_duration_mins, speed_mph, hour_of_day
FROM clean_trips
