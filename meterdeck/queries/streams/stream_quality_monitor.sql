SELECT vendorid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS raw_rows,
    count(*) FILTER (failed_field_rules <> '') AS field_rejects,
    count(*) FILTER (failed_field_rules = '' AND failed_rules <> '') AS derived_rejects,
    count(*) FILTER (failed_rules = '') AS clean_rows, (raw_rows - clean_rows) / raw_rows AS reject_share
FROM judged_trips
GROUP BY vendorid, pickup_date
