WITH quartiles AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare,
        3 * (q3_fare - q1_fare) + 0.005 AS margin
    FROM clean_trips
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, route_trips, q1_fare, q3_fare,
    if(fare_amount > q3_fare, 'high', 'low') AS side
FROM clean_trips JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare_amount > q3_fare + margin OR fare_amount < q1_fare - margin
