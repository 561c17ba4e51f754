"""Streaming jobs that update reports incrementally. Late rows are always included.

The hourly and top-zone reports have one row of state per hour or location and use Spark's streaming
aggregation. The other reports grow over time, so each batch's totals are merged into a versioned table
instead, which rewrites only the affected monthly partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import cleaning_funnel
from meterdeck.operators.joins import join_pickup_zone
from meterdeck.operators.reports import hourly_report, top_zone_report
from meterdeck.operators.totals import sum_exprs, trip_totals
from meterdeck.schema import CHECKED_COLUMNS, PICKUP_TIME, TRIP_SCHEMA
from meterdeck.session import clone_session
from meterdeck.sources.scratch import materialize
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming.feed import FileStreamSource

# Every partition commits its state in every batch, so avoid spreading a few hundred rows over thousands of them.
STATE_PARTITIONS = 4


def _maintain_report(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    limits: Limits,
    key: str,
    report_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """After each batch, overwrite the table in `folder` with `report_fn` applied to all trip totals by `key`."""
    table = feed.table(spark, folder)

    def overwrite_report(totals: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch instead of skipping it: Spark only commits state when the batch is consumed.
        table.replace(report_fn(materialize(totals)).coalesce(1))

    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    )
    feed.for_each_batch(
        folder,
        trip_totals(feed.read_clean_trips(session, limits), key),
        overwrite_report,
        "complete",
    )


def update_trips_by_hour(
    spark: SparkSession, feed: FileStreamSource, folder: str, limits: Limits = Limits()
) -> None:
    """Overwrite the hourly report after each batch."""
    _maintain_report(spark, feed, folder, limits, "hour_of_day", hourly_report)


def update_top_pickup_zones(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    zones: DataFrame,
    k: int = 50,
    limits: Limits = Limits(),
) -> None:
    """Overwrite the report of the `k` busiest zones after each batch.

    State is keyed by location id and zone names are joined afterwards, so restarting with a newer lookup
    updates all names.
    """
    _maintain_report(
        spark,
        feed,
        folder,
        limits,
        "pulocationid",
        lambda totals: top_zone_report(totals, zones, k),
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*sum_exprs(*sum_columns))


def borough_windows(
    trips: DataFrame,
    zones: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate trip counts and fares per borough over sliding windows.

    `window_duration` must be a multiple of `slide_duration`. Trips are pre-aggregated per slide interval, so only
    the partial aggregates are replicated across overlapping windows.
    """
    partial_totals = (
        join_pickup_zone(trips, zones, ["borough"])
        .groupBy(
            "borough",
            F.window(PICKUP_TIME, slide_duration)["start"].alias("step_start"),
        )
        .agg(F.count("*").alias("trip_count"), F.sum("fare_amount").alias("fare_sum"))
    )
    return (
        partial_totals.groupBy(
            "borough", F.window("step_start", window_duration, slide_duration)
        )
        .agg(*sum_exprs("trip_count", "fare_sum"))
        .select("borough", "window.start", "window.end", "trip_count", "fare_sum")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


def update_borough_windows(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    zones: DataFrame,
    limits: Limits = Limits(),
) -> None:
    """Update demand per borough in one-hour windows that slide every 15 minutes."""
    table = feed.table(spark, folder, "window_start")

    def sum_window_totals(windows: DataFrame) -> DataFrame:
        return _sum_by_keys(
            windows,
            ["borough", "window_start", "window_end"],
            ["trip_count", "fare_sum"],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(borough_windows(batch_df, zones)), sum_window_totals, batch_id
        )

    trips = feed.read_clean_trips(spark, limits).select(
        "pulocationid", PICKUP_TIME, "fare_amount"
    )
    feed.for_each_batch(folder, trips, process_batch)


def update_quality_counts(
    spark: SparkSession, feed: FileStreamSource, folder: str, limits: Limits = Limits()
) -> None:
    """Update the cleaning funnel per meter vendor and pickup date. Read it with `read_quality_report`."""
    table = feed.table(spark, folder, "pickup_date")
    keys = ["vendorid", "pickup_date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        funnel = materialize(cleaning_funnel(batch_df, *keys, limits=limits))
        table.merge(
            funnel,
            lambda df: _sum_by_keys(df, keys, funnel.drop(*keys).columns),
            batch_id,
        )

    raw_trips = feed.read(spark, TRIP_SCHEMA).withColumn(
        "pickup_date", F.to_date(PICKUP_TIME)
    )
    feed.for_each_batch(
        folder, raw_trips.select(*keys, *CHECKED_COLUMNS), process_batch
    )


def read_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return reject counts for the field rules and for the duration and speed rules, per vendor and pickup date."""
    raw_rows = F.col("raw_rows")
    valid_rows = F.col("after_field_rules")
    clean_rows = F.col("clean_rows")
    funnel = VersionedTable(spark, folder).read()
    return funnel.select(
        "vendorid",
        "pickup_date",
        raw_rows,
        (raw_rows - valid_rows).alias("field_rejects"),
        (valid_rows - clean_rows).alias("derived_rejects"),
        clean_rows,
        (F.col("removed_rows") / raw_rows).alias("reject_share"),
    )
