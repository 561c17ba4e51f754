SELECT mile_band, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
    sum(count(*)) OVER (ORDER BY mile_band) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT *, floor(trip_distance)::INT AS mile_band FROM clean_trips)
GROUP BY mile_band
