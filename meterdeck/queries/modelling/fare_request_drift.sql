WITH samples AS (
    UNPIVOT (
        SELECT trip_distance, trip_duration_mins, passenger_count, hour_of_day::DOUBLE AS hour_of_day, 0 AS is_request
        FROM clean_trips
        UNION ALL
        SELECT trip_distance, trip_duration_mins, passenger_count, hour(pickup_at), 1 FROM fare_requests
    ) ON trip_distance, trip_duration_mins, passenger_count, hour_of_day INTO NAME measure VALUE value
), gaps AS (
    SELECT *, sum(is_request) OVER so_far / sum(is_request) OVER whole
        - sum(1 - is_request) OVER so_far / sum(1 - is_request) OVER whole AS gap
    FROM samples
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY value)
)
SELECT measure,
    count(*) FILTER (is_request = 0) AS trip_count, avg(value) FILTER (is_request = 0) AS trip_mean,
    count(*) FILTER (is_request = 1) AS request_count, avg(value) FILTER (is_request = 1) AS request_mean,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY measure
HAVING trip_count > 0 AND request_count > 0
