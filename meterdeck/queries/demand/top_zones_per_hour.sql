SELECT hour_of_day,
    (row_number() OVER (PARTITION BY hour_of_day ORDER BY count(*) DESC, zone, borough))::INT AS position,
    zone, borough, count(*) AS pickup_count,
    (count(*) / sum(count(*)) OVER (PARTITION BY hour_of_day))
        / (sum(count(*)) OVER (PARTITION BY zone, borough) / sum(count(*)) OVER ()) AS lift
FROM located_trips
GROUP BY hour_of_day, zone, borough
QUALIFY position <= 10
