WITH latest AS (
    SELECT value[1]::BIGINT AS locationid, value[2:4] AS names, release_date
    FROM parsed_lines
    WHERE value[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY release_date DESC, line_no DESC, line_id DESC) = 1
), stored AS (
    SELECT locationid, [borough, zone, service_zone] AS names FROM zones
), merged AS (
    SELECT locationid, coalesce(latest.names, stored.names) AS names, stored.names AS earlier, release_date
    FROM stored FULL JOIN latest USING (locationid)
)
SELECT locationid, names[1] AS borough, names[2] AS zone, names[3] AS service_zone, release_date,
    CASE WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM names THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged
