"""Data quality queries: raw data profiling, rejected row analysis and audits for issues that cleaning misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.operators import audits, cleaning, drift, profiling
from meterdeck.plans import publish
from meterdeck.plans.support import show
from meterdeck.queries import inputs
from meterdeck.schema import CHECKED_COLUMNS
from meterdeck.sources.scratch import scratch_folder


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the raw trips and the zone lookup."""

    def profile_table(name: str) -> DataFrame:
        df = spark.read.parquet(inputs.path(data_dir, name))
        return profiling.profile_columns(df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return profile_table("trips").unionByName(profile_table("zones"))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct code, flag and fare in the raw trips, and per zone and service zone in the lookup."""

    def count_values(name: str, df: DataFrame, *columns: str) -> DataFrame:
        return profiling.distinct_values(df, *columns).select(
            F.lit(name).alias("table_name"), "*"
        )

    trip_columns = (
        "vendorid",
        "passenger_count",
        "ratecodeid",
        "store_and_fwd_flag",
        "payment_type",
        "fare_amount",
    )
    trip_value_counts = count_values(
        "trips", inputs.raw(spark, data_dir), *trip_columns
    )
    return trip_value_counts.unionByName(
        count_values("zones", inputs.zones(spark, data_dir), "zone", "service_zone")
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row and column counts as a quick completeness check on a delivery."""
    return profiling.table_shape(inputs.raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of missing values per raw column, in descending order."""
    return profiling.null_counts(inputs.raw(spark, data_dir))


def describe_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of raw fare, distance, passenger count and tip."""
    return profiling.describe_numeric(inputs.raw(spark, data_dir))


def preview_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest raw trips."""
    return profiling.get_first_rows(
        inputs.raw(spark, data_dir).select(*CHECKED_COLUMNS), 3, CHECKED_COLUMNS
    )


def preview_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest clean trips with their derived columns."""
    return cleaning.preview_clean_trips(inputs.trips(spark, data_dir))


def zone_lookup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations and zone names per borough, and log the first 20 rows of the lookup."""
    zones = inputs.zones(spark, data_dir)
    show("Zone lookup", zones.orderBy("locationid"), 20)
    return profiling.summarize_lookup_boroughs(zones)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per delivery."""
    return cleaning.cleaning_funnel(inputs.raw(spark, data_dir), "file_month")


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per meter vendor."""
    return cleaning.rule_failure_counts(inputs.raw(spark, data_dir))


def cleaning_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would pass cleaning if one of its upper limits were lowered or raised."""
    return cleaning.limit_sensitivity(inputs.raw(spark, data_dir))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected row for review, along with the rules it fails."""
    folder = scratch_folder(spark, "quarantine")
    return publish.quarantine_rejected_trips(
        spark, inputs.path(data_dir, "trips"), folder
    )


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips that the reports count more than once."""
    return audits.find_duplicate_trips(inputs.trips(spark, data_dir))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each delivery's trips by the month in which they actually occurred."""
    return audits.out_of_month_trips(inputs.trips(spark, data_dir))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs that appear only in the trips or only in the zone lookup."""
    return audits.unmatched_location_ids(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def net_fares_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares per pickup location before and after netting out reversed trips."""
    return audits.net_fares_after_reversals(inputs.raw(spark, data_dir))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the fare and its main predictors between consecutive deliveries."""
    return drift.monthly_drift(inputs.trips(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per vendor and delivery."""
    return audits.reconcile_bills(inputs.trips(spark, data_dir))
