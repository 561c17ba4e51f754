SELECT 'trips_by_hour' AS report, (row_number() OVER (ORDER BY hour_of_day))::INT AS position,
    hour_of_day, NULL::VARCHAR AS zone, NULL::VARCHAR AS borough, count(*) AS trip_count,
    round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance,
    round(avg(trip_duration_mins)::DECIMAL(18, 9), 2)::DOUBLE AS avg_duration
FROM clean_trips
GROUP BY hour_of_day
UNION ALL
SELECT 'top_pickup_zones', (row_number() OVER (ORDER BY count(*) DESC, zone, borough))::INT AS position,
    NULL, zone, borough, count(*), round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE, NULL, NULL
FROM located_trips
GROUP BY zone, borough
QUALIFY position <= 50
UNION ALL
SELECT 'borough_summary', (row_number() OVER (ORDER BY count(*) DESC, borough))::INT,
    NULL, NULL, borough, count(*), round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE, NULL
FROM located_trips
GROUP BY borough
