WITH versions AS (
    SELECT locationid, borough, DATE '0001-01-01' AS valid_from FROM zones
    UNION ALL
    SELECT value[1]::BIGINT AS id, value[2], release_date
    FROM parsed_lines
    WHERE value[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, release_date ORDER BY line_no DESC, line_id DESC) = 1
)
SELECT file_month, v.borough, count(*) AS trip_count,
    count(*) FILTER (z.locationid IS NULL OR z.borough IS DISTINCT FROM v.borough) AS moved_trips,
    avg(fare_amount) AS avg_fare
FROM clean_trips
ASOF JOIN versions v ON pulocationid = v.locationid AND tpep_pickup_datetime::DATE >= v.valid_from
LEFT JOIN zones z ON pulocationid = z.locationid
GROUP BY ALL
