SELECT zone, borough, count(*) AS pickup_count, round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare
FROM located_trips
GROUP BY zone, borough
