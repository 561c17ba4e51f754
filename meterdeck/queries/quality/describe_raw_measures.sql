WITH finite AS (
    SELECT measure, value
    FROM (UNPIVOT trips ON fare_amount, trip_distance, passenger_count, tip_amount INTO NAME measure VALUE value)
    WHERE isfinite(value)
)
SELECT measure, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['fare_amount', 'trip_distance', 'passenger_count', 'tip_amount']) AS measures(measure)
LEFT JOIN finite USING (measure)
GROUP BY measure
