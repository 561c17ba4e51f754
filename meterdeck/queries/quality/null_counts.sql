SELECT column_name, missing_count, missing_count / nullif((SELECT count(*) FROM trips), 0) AS missing_share
FROM (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM trips)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
