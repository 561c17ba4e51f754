WITH pickups AS (SELECT pulocationid AS locationid, count(*) AS n FROM clean_trips GROUP BY ALL),
dropoffs AS (SELECT dolocationid AS locationid, count(*) AS n FROM clean_trips GROUP BY ALL)
SELECT locationid, if(zones.locationid IS NULL, 'not_in_lookup', 'unused') AS problem,
    coalesce(pickups.n, 0) AS pickup_count, coalesce(dropoffs.n, 0) AS dropoff_count
FROM pickups FULL JOIN dropoffs USING (locationid) FULL JOIN zones USING (locationid)
WHERE zones.locationid IS NULL OR pickups.n IS NULL AND dropoffs.n IS NULL
