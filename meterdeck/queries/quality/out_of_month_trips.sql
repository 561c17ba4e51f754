SELECT file_month, pickup_month, date_diff('month', pickup_month, file_month)::INT AS months_late,
    count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS delivery_share
FROM (SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM clean_trips)
GROUP BY file_month, pickup_month
