SELECT borough, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
    count(*) AS trip_count, sum(fare_amount) AS fare_sum
FROM (
    SELECT borough, fare_amount,
        time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM located_trips
)
GROUP BY borough, window_start
