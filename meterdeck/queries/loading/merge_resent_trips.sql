WITH winners AS (
    SELECT * EXCLUDE (record_id, received_at, remark)
    FROM resent_trips
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT t.*, 'kept' AS outcome
FROM trips t ANTI JOIN winners w
    ON t.vendorid IS NOT DISTINCT FROM w.vendorid
    AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
    AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
    AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
    AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
UNION ALL BY NAME
SELECT w.*, if(EXISTS (
    SELECT 1 FROM trips t
    WHERE t.vendorid IS NOT DISTINCT FROM w.vendorid
        AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
        AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
        AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
        AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
), 'replaced', 'inserted') AS outcome
FROM winners w
