SELECT file_month, pulocationid, dolocationid,
    (sum(count(*)) OVER (PARTITION BY file_month, pulocationid, dolocationid))::BIGINT AS trip_count,
    fare_amount AS flat_fare, count(*) / trip_count AS flat_share
FROM clean_trips
GROUP BY file_month, pulocationid, dolocationid, fare_amount
QUALIFY trip_count >= 20 AND flat_share > 0.5
