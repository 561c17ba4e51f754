SELECT *, count(*) AS row_count
FROM (
    SELECT 'trips', 'vendorid', vendorid, NULL::DOUBLE, NULL::VARCHAR FROM trips
    UNION ALL SELECT 'trips', 'passenger_count', NULL, passenger_count, NULL FROM trips
    UNION ALL SELECT 'trips', 'ratecodeid', NULL, ratecodeid, NULL FROM trips
    UNION ALL SELECT 'trips', 'store_and_fwd_flag', NULL, NULL, store_and_fwd_flag FROM trips
    UNION ALL SELECT 'trips', 'payment_type', payment_type, NULL, NULL FROM trips
    UNION ALL SELECT 'trips', 'fare_amount', NULL, fare_amount, NULL FROM trips
    UNION ALL SELECT 'zones', 'zone', NULL, NULL, zone FROM zones
    UNION ALL SELECT 'zones', 'service_zone', NULL, NULL, service_zone FROM zones
) AS entries(table_name, column_name, whole_value, number_value, text_value)
GROUP BY ALL
