SELECT borough, payment_type, count(*) AS trip_count, count(*) FILTER (tip_amount > 0) AS tipped_count,
    avg(tip_amount) AS avg_tip, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM located_trips
WHERE isfinite(tip_amount)
GROUP BY borough, payment_type
