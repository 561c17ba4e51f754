WITH exposed AS (
    FROM (DESCRIBE SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
        dolocationid, fare_amount, tip_amount, total_amount, trip_duration_mins, speed_mph, hour_of_day, file_month
    FROM clean_trips)
)
SELECT 'column' AS kind, column_name,
    CASE column_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
        AS data_type,
    column_name IN ('file_month', 'hour_of_day') AS is_partition
FROM exposed
UNION ALL BY NAME
SELECT 'partition' AS kind, file_month, hour_of_day, count(*) AS trip_count
FROM clean_trips
GROUP BY ALL
