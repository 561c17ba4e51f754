SELECT borough, hour_of_day, count(*) AS trip_count, median(speed_mph) AS median_speed, all_day_median,
    avg((speed_mph < all_day_median)::INT) AS slow_share
FROM (SELECT *, median(speed_mph) OVER (PARTITION BY borough) AS all_day_median FROM located_trips)
GROUP BY borough, hour_of_day, all_day_median
