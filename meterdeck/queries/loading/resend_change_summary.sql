WITH winners AS (
    SELECT *
    FROM resent_trips
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, record_id DESC) = 1
), originals AS (
    SELECT *
    FROM trips
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY total_amount DESC, fare_amount DESC, tip_amount DESC, passenger_count DESC) = 1
)
SELECT w.file_month,
    CASE WHEN o.file_month IS NULL THEN 'new_trip'
        WHEN w.total_amount = 0 AND o.total_amount <> 0 THEN 'voided'
        WHEN w.fare_amount IS DISTINCT FROM o.fare_amount THEN 'fare'
        WHEN w.tip_amount IS DISTINCT FROM o.tip_amount THEN 'tip'
        WHEN w.passenger_count IS DISTINCT FROM o.passenger_count THEN 'passengers'
        WHEN w.total_amount IS DISTINCT FROM o.total_amount THEN 'total'
        ELSE 'nothing' END AS change,
    count(*) AS trip_count,
    avg(w.received_at::DATE - last_day(w.file_month)) AS avg_days_late,
    sum(if(isfinite(w.fare_amount), w.fare_amount, 0) - if(isfinite(o.fare_amount), o.fare_amount, 0)) AS fare_change
FROM winners w LEFT JOIN originals o
    ON o.vendorid IS NOT DISTINCT FROM w.vendorid
    AND o.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
    AND o.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
    AND o.pulocationid IS NOT DISTINCT FROM w.pulocationid
    AND o.dolocationid IS NOT DISTINCT FROM w.dolocationid
GROUP BY ALL
