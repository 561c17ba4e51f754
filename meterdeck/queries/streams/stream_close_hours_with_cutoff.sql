-- The result when all files are taken in as one batch.
WITH judged AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        CASE WHEN hour_start >= date_trunc('month', file_month) + INTERVAL 1 MONTH THEN 'future'
            WHEN hour_start < date_trunc('month', file_month) - INTERVAL 48 HOURS THEN 'late' END AS reason
    FROM clean_trips
), hours AS (
    SELECT hour_start, sum(count(*)) OVER (ORDER BY hour_start DESC) AS reached, sum(count(*)) OVER () AS total
    FROM judged
    WHERE reason IS NULL
    GROUP BY hour_start
), clock AS (
    SELECT max(hour_start) - INTERVAL 48 HOURS AS first_open_hour
    FROM hours
    WHERE reached >= greatest(total * 0.05::DOUBLE, 20)
)
SELECT pulocationid, hour_start,
    coalesce(reason, if(hour_start < (FROM clock), 'closed', 'open')) AS status,
    count(*) AS pickup_count
FROM judged
GROUP BY pulocationid, hour_start, reason
