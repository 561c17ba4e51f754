SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, count(*) AS copies,
    count(DISTINCT fare_amount) AS distinct_fares, count(DISTINCT file_month) AS deliveries,
    min(file_month) AS first_file_month
FROM clean_trips
GROUP BY ALL
HAVING count(*) > 1
