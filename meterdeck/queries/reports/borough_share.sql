SELECT borough, count(*) AS trip_count,
    floor(1000 * count(*) / (SELECT count(*) FROM clean_trips) + 0.5) / 10 AS share_pct
FROM located_trips
GROUP BY borough
