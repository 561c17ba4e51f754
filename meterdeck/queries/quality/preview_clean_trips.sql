SELECT (row_number() OVER (
        ORDER BY tpep_pickup_datetime, trip_distance, fare_amount, trip_duration_mins))::INT AS position,
    tpep_pickup_datetime, trip_distance, fare_amount, trip_duration_mins, hour_of_day, speed_mph
FROM clean_trips
QUALIFY position <= 5
