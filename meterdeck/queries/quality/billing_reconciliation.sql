WITH gaps AS (
    SELECT file_month, vendorid,
        total_amount - list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee]) AS gap
    FROM clean_trips
)
SELECT file_month, vendorid,
    CASE WHEN NOT isfinite(gap) THEN 'unknown' WHEN gap > 0.005 THEN 'over'
        WHEN gap < -0.005 THEN 'under' ELSE 'matches' END AS verdict,
    count(*) AS trip_count, sum(gap) FILTER (isfinite(gap)) AS gap_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY file_month, vendorid) AS trip_share
FROM gaps
GROUP BY file_month, vendorid, verdict
