SELECT formula, file_month, count(*) AS trip_count, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias,
    if(min(fare_amount) < max(fare_amount), 1 - avg(e * e) / var_pop(fare_amount), NULL) AS r2
FROM (
    SELECT 'fitted' AS formula, *, fare_amount - (3.60 + 3.02 * trip_distance + 0.32 * trip_duration_mins) AS e
    FROM clean_trips
    UNION ALL
    SELECT 'meter', *, fare_amount - (3.00 + 2.50 * trip_distance + 0.50 * trip_duration_mins)
    FROM clean_trips
)
GROUP BY formula, file_month
