WITH waits AS (
    SELECT t.dolocationid, hour(t.tpep_dropoff_datetime)::INT AS dropoff_hour,
        (epoch_us(following.tpep_pickup_datetime) - epoch_us(t.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM clean_trips t ASOF LEFT JOIN clean_trips following
        ON t.dolocationid = following.pulocationid AND t.tpep_dropoff_datetime <= following.tpep_pickup_datetime
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoff_count, count(*) FILTER (wait <= 3600) AS matched_count,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_secs
FROM waits
GROUP BY dolocationid, dropoff_hour
