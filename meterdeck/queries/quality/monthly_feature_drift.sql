WITH months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM clean_trips)
    QUALIFY previous_month IS NOT NULL
), samples AS (
    SELECT m.file_month, measure, previous_month, value, v.file_month = m.file_month AS is_current
    FROM (
        UNPIVOT clean_trips ON fare_amount, trip_distance, trip_duration_mins, passenger_count
        INTO NAME measure VALUE value
    ) v
    JOIN months m ON v.file_month IN (m.file_month, m.previous_month)
), gaps AS (
    SELECT *, sum(is_current::INT) OVER so_far / sum(is_current::INT) OVER pair
        - sum(1 - is_current::INT) OVER so_far / sum(1 - is_current::INT) OVER pair AS gap
    FROM samples
    WINDOW pair AS (PARTITION BY file_month, measure), so_far AS (PARTITION BY file_month, measure ORDER BY value)
)
SELECT file_month, measure, previous_month, avg(value) FILTER (is_current) AS mean_value,
    avg(value) FILTER (NOT is_current) AS previous_mean, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY file_month, measure, previous_month
