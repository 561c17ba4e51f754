SELECT 'raw_trips' AS dataset, count(*) AS row_count, count(*) AS trips_covered FROM trips
UNION ALL SELECT 'published_trips', count(*), count(*) FROM clean_trips
UNION ALL SELECT 'trip_table', count(*), count(*) FROM clean_trips
UNION ALL SELECT 'trips_by_hour', count(DISTINCT hour_of_day), count(*) FROM clean_trips
UNION ALL SELECT 'top_pickup_zones', count(*), coalesce(sum(n), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM located_trips GROUP BY zone, borough ORDER BY n DESC LIMIT 50)
UNION ALL SELECT 'borough_summary', count(*), coalesce(sum(n), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM located_trips GROUP BY borough)
UNION ALL SELECT 'fare_model', 6, count(*) FROM clean_trips
