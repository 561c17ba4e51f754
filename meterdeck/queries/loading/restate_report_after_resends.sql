WITH winners AS (
    SELECT * EXCLUDE (record_id, received_at, remark)
    FROM resent_trips
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, record_id DESC) = 1
), clean_winners AS (
    SELECT file_month, hour(tpep_pickup_datetime)::INT AS hour_of_day, fare_amount,
        round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60, 2) AS minutes
    FROM winners
    WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
        AND passenger_count > 0 AND passenger_count <= 6 AND tip_amount >= 0 AND total_amount > 0
        AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        AND minutes > 0 AND minutes < 180 AND trip_distance / (minutes / 60) < 99.995
), sides AS (
    SELECT file_month, hour_of_day, fare_amount, 'before' AS side FROM clean_trips
    UNION ALL
    SELECT file_month, hour_of_day, fare_amount, 'after' FROM clean_winners
    UNION ALL
    SELECT file_month, hour_of_day, fare_amount, 'after'
    FROM clean_trips t ANTI JOIN winners w
        ON t.vendorid IS NOT DISTINCT FROM w.vendorid
        AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
        AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
        AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
        AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
)
SELECT file_month, hour_of_day,
    count(*) FILTER (side = 'before') AS trips_before, count(*) FILTER (side = 'after') AS trips_after,
    sum(if(side = 'before', fare_amount, 0)) AS fare_before, sum(if(side = 'after', fare_amount, 0)) AS fare_after
FROM sides
GROUP BY file_month, hour_of_day
