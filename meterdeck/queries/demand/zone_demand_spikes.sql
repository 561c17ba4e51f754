WITH calendar AS (
    SELECT day::DATE AS day, count(*) OVER (PARTITION BY isodow(day)) - 1 AS other_dates
    FROM (
        SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT date_trunc('month', file_month)::TIMESTAMP AS first_day FROM trips)
    )
), hours AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, other_dates,
        count(*) AS pickup_count
    FROM clean_trips JOIN calendar ON tpep_pickup_datetime::DATE = day
    GROUP BY ALL
), compared AS (
    SELECT *, sum(pickup_count) OVER (PARTITION BY pulocationid, isodow(hour_start), hour(hour_start))
        - pickup_count AS other_pickups
    FROM hours
)
SELECT pulocationid, hour_start, pickup_count, other_pickups / other_dates AS usual_count
FROM compared
WHERE pickup_count >= 5 AND pickup_count * other_dates > 3 * other_pickups
