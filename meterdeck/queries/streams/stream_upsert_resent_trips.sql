SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, record_id, received_at,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount, remark,
    count(DISTINCT record_id) OVER trip AS versions
FROM resent_trips
WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
QUALIFY row_number() OVER (trip ORDER BY received_at DESC, record_id DESC) = 1
