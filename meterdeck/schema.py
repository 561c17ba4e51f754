"""Column names and declared schemas for the input datasets."""

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE_KEY = ("pulocationid", "dolocationid")
ZONE_NAME_COLUMNS = ("borough", "zone", "service_zone")

# Trips have no primary key, so these columns serve as a composite natural key.
TRIP_KEY = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEY)

# Raw columns validated during cleaning. All other columns pass through unchanged.
CHECKED_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "passenger_count",
    "trip_distance",
    *ROUTE_KEY,
    "fare_amount",
    "tip_amount",
    "total_amount",
)
DERIVED_COLUMNS = ("trip_duration_mins", "speed_mph", "hour_of_day")
# The amounts that should add up to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
PROFILED_MEASURES = ("fare_amount", "trip_distance", "passenger_count", "tip_amount")

TRIP_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, file_month date
"""
CLEAN_TRIP_SCHEMA = (
    f"{TRIP_SCHEMA}, trip_duration_mins double, speed_mph double, hour_of_day int"
)
RESENT_TRIP_SCHEMA = """
    record_id bigint, received_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz,
    tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, ratecodeid int,
    pulocationid bigint, dolocationid bigint, payment_type int, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, file_month date, remark string
"""
FARE_REQUEST_SCHEMA = """
    request_id bigint, pickup_at timestamp_ntz, pulocationid bigint, dolocationid bigint,
    trip_distance double, trip_duration_mins double, passenger_count double
"""
CHARGED_FARE_SCHEMA = "request_id bigint, charged_at timestamp_ntz, charged_fare double"
ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
LOOKUP_LINE_SCHEMA = "line_id bigint, release_date date, line_no int, line_text string"

DATASET_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "zones": ZONE_SCHEMA,
    "resent_trips": RESENT_TRIP_SCHEMA,
    "fare_requests": FARE_REQUEST_SCHEMA,
    "charged_fares": CHARGED_FARE_SCHEMA,
    "zone_lookup_lines": LOOKUP_LINE_SCHEMA,
}
