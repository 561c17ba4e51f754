SELECT 'raw_rows' AS figure, NULL::VARCHAR AS subject, count(*)::DOUBLE AS value FROM trips
UNION ALL SELECT 'clean_rows', NULL, count(*) FROM clean_trips
UNION ALL SELECT 'removed_rows', NULL, count(*) FROM judged_trips WHERE failed_rules <> ''
UNION ALL (
    SELECT 'busiest_hour', hour_of_day::VARCHAR, count(*) AS n
    FROM clean_trips GROUP BY hour_of_day ORDER BY n DESC, clean_trips.hour_of_day LIMIT 1
) UNION ALL (
    SELECT 'highest_fare_hour', hour_of_day::VARCHAR, round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS fare
    FROM clean_trips GROUP BY hour_of_day ORDER BY fare DESC, clean_trips.hour_of_day LIMIT 1
) UNION ALL (
    SELECT 'top_pickup_zone', zone, count(*) AS n
    FROM located_trips GROUP BY zone, borough ORDER BY n DESC, zone, borough LIMIT 1
) UNION ALL (
    SELECT 'largest_borough_share', borough, floor(1000 * count(*) / (SELECT count(*) FROM clean_trips) + 0.5) / 10
    FROM located_trips GROUP BY borough ORDER BY count(*) DESC, borough LIMIT 1
)
