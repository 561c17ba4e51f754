"""Append-only hourly pickup counts, for consumers that cannot handle updates.

An hourly window closes once event time has passed its end by more than the allowed lateness. Spark's
built-in watermark is not used because it silently drops late rows, and a single meter with its clock
set months ahead would close every window up to that time.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterdeck.functions.clock import hours_since_epoch, hour_start, month_of
from meterdeck.functions.rules import Limits
from meterdeck.operators.totals import sum_exprs
from meterdeck.schema import PICKUP_TIME
from meterdeck.sources import files
from meterdeck.sources.scratch import materialize
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming.feed import FileStreamSource

# Minimum fraction of open-window trips that must start in or after an hour for the event clock to advance to it.
EVENT_CLOCK_MIN_SHARE = 0.05


def _open_tables(
    spark: SparkSession, folder: str, table_factory: Callable = VersionedTable
) -> list[VersionedTable]:
    time_columns = {"closed": "hour_start", "open": None, "set_aside": "file_month"}
    return [
        table_factory(spark, files.join(folder, name), time_column)
        for name, time_column in time_columns.items()
    ]


def _compute_event_clock(open_counts: DataFrame, min_trips: int) -> int | None:
    """Return the latest hour with enough open-window trips starting in or after it, counted across batches."""
    hourly_counts = open_counts.groupBy("hour").agg(*sum_exprs("pickup_count"))
    latest_first = Window.orderBy(F.desc("hour"))
    running_total = F.sum("pickup_count").over(latest_first)
    total = F.sum("pickup_count").over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    meets_threshold = running_total >= F.greatest(
        total * EVENT_CLOCK_MIN_SHARE, F.lit(min_trips)
    )
    return (
        hourly_counts.select(F.when(meets_threshold, F.col("hour")).alias("hour"))
        .agg(F.max("hour"))
        .first()[0]
    )


def _quarantine_reason(first_open_hour: int | None, lateness_hours: int) -> Column:
    """Return `future` for a pickup dated after its delivery month, `late` for one in a closed hour, otherwise null.

    A delivery cannot arrive before its month begins. Hours that had closed by then are treated as closed for
    its rows, even when a backlog puts several deliveries into one batch.
    """
    file_month = month_of("file_month")
    watermark = F.greatest(
        F.lit(first_open_hour), hours_since_epoch(file_month) - lateness_hours
    )
    return F.when(month_of(PICKUP_TIME) > file_month, "future").when(
        hours_since_epoch(PICKUP_TIME) < watermark, "late"
    )


def close_hours(
    spark: SparkSession,
    feed: FileStreamSource,
    folder: str,
    lateness: timedelta = timedelta(hours=48),
    min_trips: int = 20,
    limits: Limits = Limits(),
) -> None:
    """Append final pickup counts per location and hour to `closed`; quarantine late and future trips in `set_aside`.

    The only state is the `open` table: one count per location for each hour that has not closed yet. The event clock
    advances to an hour once at least `min_trips` of those trips, and at least 5% of them, start in or after it.
    A few meters with clocks running ahead therefore cannot close a window, even in a small batch.
    """
    closed_table, open_table, quarantine_table = _open_tables(spark, folder, feed.table)
    lateness_hours = -(-lateness // timedelta(hours=1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if open_table.has_batch(batch_id):
            return
        first_open_hour = open_table.notes.get("first_open_hour")
        flagged_df = batch_df.withColumn(
            "reason", _quarantine_reason(first_open_hour, lateness_hours)
        )
        counts = (
            flagged_df.where(F.col("reason").isNull())
            .groupBy("pulocationid", hours_since_epoch(PICKUP_TIME).alias("hour"))
            .agg(F.count("*").alias("pickup_count"))
        )
        if open_table.exists:
            counts = (
                counts.unionByName(open_table.read())
                .groupBy("pulocationid", "hour")
                .agg(*sum_exprs("pickup_count"))
            )
        counts = materialize(counts)
        if (event_hour := _compute_event_clock(counts, min_trips)) is not None:
            first_open_hour = max(
                hour
                for hour in (first_open_hour, event_hour - lateness_hours)
                if hour is not None
            )

        is_open = (
            F.lit(True) if first_open_hour is None else F.col("hour") >= first_open_hour
        )
        final_counts = counts.where(~is_open).withColumn(
            "hour_start", hour_start(F.col("hour"))
        )
        quarantine_table.append(flagged_df.where(F.col("reason").isNotNull()), batch_id)
        closed_table.append(
            final_counts.select("pulocationid", "hour_start", "pickup_count"), batch_id
        )
        # Commit the state last so that an interrupted batch is replayed from the same state.
        open_table.replace(
            counts.where(is_open),
            batch_id=batch_id,
            notes={"first_open_hour": first_open_hour},
        )

    feed.for_each_batch(folder, feed.read_clean_trips(spark, limits), process_batch)


def read_hour_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of all clean trips by location, hour and `status`: closed, open, late or future."""
    closed_df, open_df, quarantine_df = (
        table.read() for table in _open_tables(spark, folder)
    )
    grouped = quarantine_df.groupBy(
        "pulocationid",
        hours_since_epoch(PICKUP_TIME).alias("hour"),
        F.col("reason").alias("status"),
    )
    unpublished_df = (
        grouped.agg(F.count("*").alias("pickup_count"))
        .unionByName(open_df.withColumn("status", F.lit("open")))
        .select(
            "pulocationid",
            hour_start(F.col("hour")).alias("hour_start"),
            "status",
            "pickup_count",
        )
    )
    return unpublished_df.unionByName(closed_df.withColumn("status", F.lit("closed")))
