SELECT * EXCLUDE (trip_duration_mins, speed_mph, hour_of_day, failed_field_rules)
FROM judged_trips
WHERE failed_rules <> ''
