SELECT (row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid))::INT AS position,
    pulocationid, dolocationid, origin.zone AS pickup_zone, destination.zone AS dropoff_zone,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_duration_mins) AS avg_duration
FROM clean_trips
LEFT JOIN zones origin ON pulocationid = origin.locationid
LEFT JOIN zones destination ON dolocationid = destination.locationid
GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY position <= 100
