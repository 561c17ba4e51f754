WITH timed_trips AS NOT MATERIALIZED (
    SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60, 2) AS trip_duration_mins
    FROM trips
), derived_trips AS NOT MATERIALIZED (
    -- Going through text rounds the shortest decimal form of the double, so 1.005 gives 1.01.
    SELECT *,
        CASE WHEN trip_duration_mins > 0
            THEN round(TRY_CAST((trip_distance / (trip_duration_mins / 60))::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE
            ELSE 0 END AS speed_mph,
        hour(tpep_pickup_datetime)::INT AS hour_of_day
    FROM timed_trips
), judged_trips AS NOT MATERIALIZED (
    SELECT *,
        concat_ws(',',
            if(fare_amount > 0 AND fare_amount < 500, NULL, 'fare'),
            if(trip_distance > 0 AND trip_distance < 100, NULL, 'distance'),
            if(passenger_count > 0 AND passenger_count <= 6, NULL, 'passengers'),
            if(tip_amount >= 0 AND total_amount > 0, NULL, 'amounts'),
            if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                OR pulocationid IS NULL OR dolocationid IS NULL, 'required', NULL)
        ) AS failed_field_rules,
        if(failed_field_rules <> '', failed_field_rules, concat_ws(',',
            if(trip_duration_mins > 0 AND trip_duration_mins < 180, NULL, 'duration'),
            if(speed_mph < 100, NULL, 'speed')
        )) AS failed_rules
    FROM derived_trips
), clean_trips AS (
    SELECT * EXCLUDE (failed_field_rules, failed_rules) FROM judged_trips WHERE failed_rules = ''
), located_trips AS (
    SELECT clean_trips.*, zone, borough, service_zone FROM clean_trips JOIN zones ON pulocationid = locationid
), split_lines AS (
    SELECT line_id, release_date, line_no,
        regexp_extract(
            line_text,
            '^([0-9]{1,18}|"[0-9]{1,18}")' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
            ['id', 'borough', 'zone', 'service_zone']
        ) AS field
    FROM zone_lookup_lines
    WHERE line_no <> 1 AND line_text <> ''
), parsed_lines AS (
    SELECT line_id, release_date, line_no,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [field.id, field.borough, field.zone, field.service_zone]] AS value
    FROM split_lines
)
