SELECT vendorid, rule_name,
    count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
    count(*) FILTER (failed[1] = rule_name) AS first_failed_rows,
    count(*) FILTER (failed = [rule_name]) AS only_failed_rows
FROM (
    SELECT vendorid, string_split(failed_rules, ',') AS failed,
        unnest(['fare', 'distance', 'passengers', 'amounts', 'required', 'duration', 'speed']) AS rule_name
    FROM judged_trips
)
GROUP BY vendorid, rule_name
