SELECT locationid, clock_hour, count(*) FILTER (arrivals < 0) AS pickup_count,
    count(*) FILTER (arrivals > 0) AS dropoff_count, sum(arrivals)::BIGINT AS net_arrivals
FROM (
    SELECT pulocationid AS locationid, hour_of_day AS clock_hour, -1 AS arrivals FROM clean_trips
    UNION ALL
    SELECT dolocationid, hour(tpep_dropoff_datetime)::INT, 1 FROM clean_trips
)
GROUP BY locationid, clock_hour
