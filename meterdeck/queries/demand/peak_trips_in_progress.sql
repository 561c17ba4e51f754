WITH levels AS (
    SELECT moment, change, sum(change) OVER (ORDER BY moment) AS in_progress
    FROM (
        SELECT tpep_pickup_datetime AS moment, 1 AS change FROM clean_trips
        UNION ALL
        SELECT tpep_dropoff_datetime, -1 FROM clean_trips
    )
)
SELECT moment::DATE AS pickup_date, count(*) AS trip_count, max(in_progress)::BIGINT AS peak_trips,
    first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY pickup_date
