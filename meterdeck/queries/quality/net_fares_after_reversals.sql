WITH cancelled AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount
    FROM clean_trips
    INTERSECT ALL
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, -fare_amount
    FROM trips WHERE fare_amount < 0
)
SELECT pulocationid, trip_count, coalesce(n, 0) AS cancelled_trips, gross_fare,
    gross_fare - coalesce(fare, 0) AS net_fare
FROM (SELECT pulocationid, count(*) AS trip_count, sum(fare_amount) AS gross_fare FROM clean_trips GROUP BY ALL)
LEFT JOIN (SELECT pulocationid, count(*) AS n, sum(fare_amount) AS fare FROM cancelled GROUP BY ALL)
    USING (pulocationid)
