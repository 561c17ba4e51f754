WITH daily AS (
    SELECT borough, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS fare_sum
    FROM located_trips
    GROUP BY ALL
)
SELECT d.borough, d.pickup_date, d.trip_count, d.fare_sum,
    sum(if(earlier.pickup_date > d.pickup_date - 7, earlier.trip_count, 0)) / 7 AS avg_trips_7d,
    max(if(earlier.pickup_date = d.pickup_date - 7, earlier.trip_count, 0)) AS trips_week_before
FROM daily d JOIN daily earlier
    ON d.borough IS NOT DISTINCT FROM earlier.borough AND d.pickup_date - earlier.pickup_date BETWEEN 0 AND 7
GROUP BY d.borough, d.pickup_date, d.trip_count, d.fare_sum
