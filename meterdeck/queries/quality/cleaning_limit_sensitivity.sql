SELECT limit_name, factor, current_value * factor AS limit_value,
    count(*) FILTER (
        fare_amount > 0 AND fare_amount < 500 * if(limit_name = 'max_fare', factor, 1)
        AND trip_distance > 0 AND trip_distance < 100 * if(limit_name = 'max_distance', factor, 1)
        AND passenger_count > 0 AND passenger_count <= 6 * if(limit_name = 'max_passengers', factor, 1)
        AND trip_duration_mins > 0 AND trip_duration_mins < 180 * if(limit_name = 'max_duration', factor, 1)
        AND speed_mph < 100 * if(limit_name = 'max_speed', factor, 1)
    ) AS clean_rows,
    clean_rows - count(*) FILTER (failed_rules = '') AS change
FROM judged_trips,
    (VALUES ('max_fare', 500), ('max_distance', 100), ('max_passengers', 6), ('max_duration', 180), ('max_speed', 100))
        AS limits(limit_name, current_value),
    unnest([0.5, 0.75, 1, 1.5, 2]::DOUBLE[]) AS factors(factor)
WHERE failed_rules NOT LIKE '%amounts%' AND failed_rules NOT LIKE '%required%'
GROUP BY limit_name, factor, current_value
