SELECT zone, borough, count(*) AS pickup_count
FROM located_trips
GROUP BY zone, borough
ORDER BY pickup_count DESC, zone, borough
LIMIT 10
