SELECT (row_number() OVER (
        ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
            dolocationid, fare_amount, tip_amount, total_amount))::INT AS position,
    tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pulocationid,
    dolocationid, fare_amount, tip_amount, total_amount
FROM trips
QUALIFY position <= 3
