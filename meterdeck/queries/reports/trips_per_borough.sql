SELECT borough, count(*) AS trip_count FROM located_trips GROUP BY borough
