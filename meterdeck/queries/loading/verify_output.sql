SELECT count(*) AS row_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE trips))
        || ',trip_duration_mins,speed_mph,hour_of_day' AS column_names
FROM clean_trips
