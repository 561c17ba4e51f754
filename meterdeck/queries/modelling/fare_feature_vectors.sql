SELECT fare_amount,
    [trip_distance, hour_of_day, pulocationid, dolocationid, trip_duration_mins, passenger_count]::DOUBLE[] AS features
FROM clean_trips
