"""Sessionize pickups into busy spells: runs of pickups at one location with no gap above a threshold.

Spark's session windows either drop late rows or keep all sessions in memory, and they send all of a
location's trips to one task. Here trips are pre-aggregated into one partial session per time bucket as long as
the maximum gap. With ten-minute buckets, even the busiest location has at most 144 partial sessions a day,
and only partial sessions are ever sorted or stored.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterdeck.functions.clock import duration, month_of, periods_since_epoch
from meterdeck.functions.rules import Limits
from meterdeck.operators.totals import sum_exprs
from meterdeck.schema import PICKUP_TIME
from meterdeck.sources.scratch import materialize
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming.feed import FileStreamSource

MAX_GAP = timedelta(minutes=10)


def build_partial_sessions(trips: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Aggregate pickups per location and time bucket. Those in a bucket are within `max_gap`, so share a session."""
    partial_sessions = trips.groupBy(
        "pulocationid", periods_since_epoch(PICKUP_TIME, max_gap).alias("slot")
    ).agg(
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("fare_sum"),
    )
    return partial_sessions.drop("slot")


def merge_partial_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_GAP, period: Column | None = None
) -> DataFrame:
    """Merge a location's partial sessions that overlap or lie within `max_gap`, but not across values of `period`."""
    keys = ["pulocationid", "period"]
    window_spec = Window.partitionBy(*keys).orderBy("first_pickup")
    max_previous_end = F.max("last_pickup").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("period", F.lit(0) if period is None else period)
        .withColumn(
            "follows_gap", F.col("first_pickup") > max_previous_end + duration(max_gap)
        )
        .withColumn("spell", F.count_if("follows_gap").over(window_spec))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_exprs("trip_count", "fare_sum"),
        )
        .select(*sessions.columns)
    )


def update_busy_spells(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    max_gap: timedelta = MAX_GAP,
    limits: Limits = Limits(),
) -> None:
    """Update the sessions in each monthly partition. A late trip extends or merges adjacent stored sessions."""
    table = feed.table(spark, folder, "first_pickup")

    def merge_within_months(sessions: DataFrame) -> DataFrame:
        return merge_partial_sessions(sessions, max_gap, month_of("first_pickup"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(build_partial_sessions(batch_df, max_gap)),
            merge_within_months,
            batch_id,
        )

    trips = feed.read_clean_trips(spark, limits).select(
        "pulocationid", PICKUP_TIME, "fare_amount"
    )
    feed.for_each_batch(folder, trips, process_batch)


def read_busy_spells(
    spark: SparkSession, folder: str, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return all sessions, merging those that span a month boundary."""
    return merge_partial_sessions(VersionedTable(spark, folder).read(), max_gap)
