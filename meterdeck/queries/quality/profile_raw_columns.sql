SELECT 'trips' AS table_name, name AS column_name, (cid + 1)::INT AS position,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM trips) AS row_count, (count(*) OVER ())::INT AS column_count, missing_count
FROM pragma_table_info('trips')
JOIN (
    UNPIVOT (
        SELECT count(if(
            COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL
        ))
        FROM trips
    ) ON COLUMNS(*) INTO NAME name VALUE missing_count
) USING (name)
UNION ALL
SELECT 'zones' AS table_name, name AS column_name, (cid + 1)::INT AS position,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM zones) AS row_count, (count(*) OVER ())::INT AS column_count, missing_count
FROM pragma_table_info('zones')
JOIN (
    UNPIVOT (
        SELECT count(if(
            COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL
        ))
        FROM zones
    ) ON COLUMNS(*) INTO NAME name VALUE missing_count
) USING (name)
