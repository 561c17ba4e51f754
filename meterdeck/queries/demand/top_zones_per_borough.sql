SELECT borough, (row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, zone))::INT AS position,
    zone, count(*) AS pickup_count, count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share
FROM located_trips
GROUP BY borough, zone
QUALIFY position <= 5
