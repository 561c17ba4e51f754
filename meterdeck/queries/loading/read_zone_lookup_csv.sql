SELECT line_id, release_date, if(value[1] IS NULL, 'malformed', 'ok') AS status,
    value[1]::BIGINT AS locationid, value[2] AS borough, value[3] AS zone, value[4] AS service_zone
FROM parsed_lines
