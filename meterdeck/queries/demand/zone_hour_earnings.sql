SELECT pulocationid, hour_of_day, count(*) AS trip_count,
    sum(fare_amount + if(isfinite(tip_amount), tip_amount, 0)) AS earnings,
    60 * earnings / sum(trip_duration_mins) AS earnings_per_hour,
    earnings / sum(trip_distance) AS earnings_per_mile
FROM clean_trips
GROUP BY pulocationid, hour_of_day
