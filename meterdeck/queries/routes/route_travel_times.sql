SELECT pulocationid, dolocationid, count(*) AS trip_count,
    quantile_cont(trip_duration_mins, 0.5) AS p50_duration, quantile_cont(trip_duration_mins, 0.9) AS p90_duration,
    quantile_cont(fare_amount, 0.5) AS p50_fare
FROM clean_trips
GROUP BY pulocationid, dolocationid
