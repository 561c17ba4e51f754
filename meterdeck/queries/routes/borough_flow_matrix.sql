SELECT t.borough AS pickup_borough, zones.borough AS dropoff_borough, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY t.borough) AS origin_share, avg(fare_amount) AS avg_fare
FROM located_trips t JOIN zones ON dolocationid = locationid
GROUP BY t.borough, zones.borough
