SELECT locationid, direction, hour_of_day, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_duration_mins) AS avg_duration, sum(fare_amount) / any_value(hour_fares) AS hour_fare_share
FROM (
    SELECT pulocationid AS locationid, 'from' AS direction, * FROM clean_trips
    UNION ALL
    SELECT dolocationid, 'to', * FROM clean_trips
)
JOIN zones USING (locationid)
JOIN (SELECT hour_of_day, sum(fare_amount) AS hour_fares FROM clean_trips GROUP BY ALL) USING (hour_of_day)
WHERE service_zone = 'Airport'
GROUP BY locationid, direction, hour_of_day
