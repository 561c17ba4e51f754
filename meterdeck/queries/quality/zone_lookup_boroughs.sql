SELECT borough, count(*) AS location_count, count(DISTINCT zone) AS name_count,
    (SELECT count(*) FROM zones) AS total_locations
FROM zones
GROUP BY borough
