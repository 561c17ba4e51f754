SELECT file_month, count(*) AS raw_rows, count(*) FILTER (failed_field_rules = '') AS after_field_rules,
    count(*) FILTER (failed_rules = '') AS clean_rows, count(*) FILTER (failed_rules <> '') AS removed_rows
FROM judged_trips
GROUP BY file_month
