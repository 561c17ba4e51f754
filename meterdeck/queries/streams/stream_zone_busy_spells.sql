WITH marked AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, fare_amount,
        pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 10 MINUTES AS follows_gap
    FROM clean_trips
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM marked
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count,
    sum(fare_amount) AS fare_sum
FROM numbered
GROUP BY pulocationid, spell
