WITH measures AS (
    SELECT * FROM unnest([
        'fare_amount', 'trip_distance', 'hour_of_day', 'pulocationid', 'dolocationid', 'trip_duration_mins',
        'passenger_count'
    ]) WITH ORDINALITY AS listed(name, place)
), vectors AS (
    SELECT [fare_amount, trip_distance, hour_of_day, pulocationid, dolocationid, trip_duration_mins,
        passenger_count]::DOUBLE[] AS v
    FROM clean_trips
)
SELECT a.name AS column_a, b.name AS column_b, count(v) AS trip_count,
    if(min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place]),
        corr(v[a.place], v[b.place]), NULL) AS correlation
FROM measures a JOIN measures b ON a.place < b.place LEFT JOIN vectors ON true
GROUP BY a.name, b.name
