WITH grid AS (
    SELECT locationid, unnest((SELECT list(DISTINCT file_month) FROM trips)) AS file_month FROM zones
), ranked AS (
    SELECT locationid, grid.file_month, count(pulocationid) AS pickup_count,
        (rank() OVER (PARTITION BY grid.file_month ORDER BY count(pulocationid) DESC))::INT AS month_rank
    FROM grid LEFT JOIN clean_trips t ON pulocationid = locationid AND t.file_month = grid.file_month
    GROUP BY locationid, grid.file_month
)
SELECT *, lag(pickup_count) OVER months AS previous_count, lag(month_rank) OVER months AS previous_rank,
    (pickup_count - previous_count) / nullif(previous_count, 0) AS growth
FROM ranked
WINDOW months AS (PARTITION BY locationid ORDER BY file_month)
