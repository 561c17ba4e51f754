"""Queries that load and incrementally update the trips and the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.operators import resends, zone_releases
from meterdeck.plans import monthly, publish, runbook, upserts, warehouse
from meterdeck.queries import inputs
from meterdeck.schema import PICKUP_TIME, ZONE_NAME_COLUMNS
from meterdeck.sources import catalog, trips
from meterdeck.sources.scratch import scratch_folder


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass all validation rules, with derived duration, speed and pickup hour."""
    return inputs.trips(spark, data_dir)


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean trips as Parquet partitioned by hour and read them back."""
    folder = scratch_folder(spark, "trips")
    publish.publish_clean_trips(spark, inputs.path(data_dir, "trips"), folder)
    return trips.read_processed_trips(spark, folder)


def verify_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names read back from the published folder."""
    return trips.verify_output(spark, inputs.prepare_published_trips(spark, data_dir))


def register_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the published trips as an external table and return its rows."""
    database = inputs.scratch_database(spark, data_dir, "table")
    folder = inputs.prepare_published_trips(spark, data_dir)
    return spark.table(catalog.register_trips_table(spark, database, "trips", folder))


def run_raw_to_reports_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw trips to reports and model, and return an inventory of its outputs."""
    return runbook.run_raw_to_reports_and_model(
        spark,
        inputs.path(data_dir, "trips"),
        inputs.prepare_lookup_csv(spark, data_dir),
        scratch_folder(spark, "run"),
        database=inputs.scratch_database(spark, data_dir, "run"),
    )


def load_months_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into its own folder, then read the trips back and aggregate by month and hour."""
    return (
        monthly.read_loaded_months(spark, inputs.prepare_monthly_trips(spark, data_dir))
        .groupBy("file_month", "hour_of_day")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("fare_sum"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )


def inspect_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and partitions of the external table over all loaded months."""
    database = inputs.scratch_database(spark, data_dir, "months")
    return warehouse.inspect_months(
        spark, inputs.prepare_monthly_trips(spark, data_dir), database
    )


def conform_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly and resent records, whose columns and types differ, in one schema and read them back."""
    folder = scratch_folder(spark, "conformed")
    paths = {name: inputs.path(data_dir, name) for name in ("trips", "resent_trips")}
    publish.conform_trip_deliveries(spark, paths, folder)
    return spark.read.parquet(folder)


def merge_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw trips by month, upsert corrected and late-arriving records, and return the merged table."""
    folder = scratch_folder(spark, "raw-store")
    upserts.store_raw_trips(spark, inputs.path(data_dir, "trips"), folder)
    return upserts.merge_resent_trips(
        spark, inputs.path(data_dir, "resent_trips"), folder
    )


def restate_report_after_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's hourly trips and fares before and after applying corrected and late-arriving records."""
    return resends.restate_hourly_totals(
        inputs.raw(spark, data_dir), inputs.table(spark, data_dir, "resent_trips")
    )


def resend_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the changes, arrival delay and fare impact of each month's resent records."""
    return resends.summarize_resend_changes(
        inputs.raw(spark, data_dir), inputs.table(spark, data_dir, "resent_trips")
    )


def read_zone_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines of the lookup releases into typed rows, flagging malformed lines."""
    parsed_df = zone_releases.parse_lookup_lines(
        inputs.table(spark, data_dir, "zone_lookup_lines")
    )
    return parsed_df.select(
        "line_id", "release_date", "status", "locationid", *ZONE_NAME_COLUMNS
    )


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all releases into the lookup table and return it with each location's change status."""
    lines = inputs.table(spark, data_dir, "zone_lookup_lines")
    return upserts.upsert_zone_lookup(
        inputs.zones(spark, data_dir), lines, scratch_folder(spark, "lookup-store")
    )


def borough_trips_as_of_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per delivery and borough, using the lookup release effective as of the pickup date."""
    lines = inputs.table(spark, data_dir, "zone_lookup_lines")
    return zone_releases.borough_trips_as_of(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir), lines
    )
