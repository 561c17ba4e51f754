"""Incremental jobs that ingest one monthly delivery at a time without modifying other months."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import clean_trips
from meterdeck.operators.totals import TOTAL_COLUMNS, mean_exprs, trip_totals
from meterdeck.plans.publish import publish
from meterdeck.schema import CLEAN_TRIP_SCHEMA
from meterdeck.session import create_publishing_session
from meterdeck.sources import files
from meterdeck.sources.deliveries import DeliveryReader
from meterdeck.sources.journal import Journal
from meterdeck.sources.trips import read_processed_trips
from meterdeck.sources.versioned_table import VersionedTable


def month_folder(root: str, month: date) -> str:
    return files.join(root, f"{month.year:04d}", f"{month.month:02d}")


def _load_journal(spark: SparkSession, root: str, month: date) -> Journal:
    return Journal(spark, files.join(root, "_loads", month.replace(day=1).isoformat()))


def has_monthly_loads(spark: SparkSession, root: str) -> bool:
    """Return whether `load_months` has started writing to `root`."""
    return "_loads" in files.list_names(spark, root)


def get_loaded_months(spark: SparkSession, root: str) -> dict[date, int]:
    """Return the trip count for each month whose latest load completed."""
    names = files.list_names(spark, files.join(root, "_loads"))
    started_months = [
        date.fromisoformat(name) for name in names if not name.startswith("_")
    ]
    journals = {month: _load_journal(spark, root, month) for month in started_months}
    return {
        month: journal.state["result"]["clean_rows"]
        for month, journal in journals.items()
        if journal.finished
    }


def load_month(
    delivery: DataFrame, root: str, month: date, limits: Limits = Limits()
) -> None:
    """Publish one delivery under `root/yyyy/mm`, overwriting any previous or partial load of it."""
    folder = month_folder(root, month)
    journal = _load_journal(delivery.sparkSession, root, month)
    files.require_replaceable(delivery.sparkSession, folder)
    journal.run(asdict(limits), lambda: asdict(publish(delivery, folder, limits)))


def load_months(
    spark: SparkSession,
    raw_path: str,
    root: str,
    months: Sequence[date] | None = None,
    limits: Limits = Limits(),
) -> list[date]:
    """Load or reload the given months (default: all not yet loaded). Return the months loaded."""
    files.require_no_overlap(spark, root, raw_path)
    reader = DeliveryReader(
        create_publishing_session(spark), raw_path, files.join(root, "_loads"), months
    )
    pending_months = (
        sorted(set(reader.months) - set(get_loaded_months(spark, root)))
        if months is None
        else list(months)
    )
    for month in pending_months:
        load_month(reader.read(month), root, month, limits)
    return pending_months


def read_loaded_months(spark: SparkSession, root: str) -> DataFrame:
    """Read the trips of all fully loaded months, merging their schemas."""
    folders = [
        month_folder(root, month)
        for month, trip_count in get_loaded_months(spark, root).items()
        if trip_count
    ]
    return (
        read_processed_trips(spark, *folders)
        if folders
        else spark.read.schema(CLEAN_TRIP_SCHEMA).parquet()
    )


def refresh_hourly_summary(
    spark: SparkSession,
    raw_path: str,
    folder: str,
    months: Sequence[date] | None = None,
    limits: Limits = Limits(),
) -> list[date]:
    """Refresh the stored summary for the given months (default: all new ones). Return the months refreshed.

    The summary holds 24 rows of totals per delivery. A refresh reads only that delivery's trips and
    overwrites only its rows, so it is idempotent.
    """
    reader = DeliveryReader(spark, raw_path, folder, months)
    summary = VersionedTable(spark, folder, "file_month")

    def compute_hourly_totals(delivery: DataFrame) -> DataFrame:
        all_hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
        spine = delivery.select("file_month").distinct().select("file_month", all_hours)
        return spine.join(
            trip_totals(clean_trips(delivery, limits), *spine.columns),
            spine.columns,
            "left",
        ).fillna(0)

    if months is None:
        months = [
            month
            for month in reader.months
            if month.isoformat() not in summary.periods()
        ]
    pending_months = list(months)
    for month in pending_months:
        summary.replace(
            compute_hourly_totals(reader.read(month)),
            [month.replace(day=1).isoformat()],
        )
    if not summary.exists:
        summary.replace(compute_hourly_totals(reader.read()))
    return pending_months


def hourly_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative hourly report as of each delivery, using only the stored summary."""
    running_window = Window.partitionBy("hour_of_day").orderBy("file_month")
    return (
        VersionedTable(spark, folder)
        .read()
        .withColumns({name: F.sum(name).over(running_window) for name in TOTAL_COLUMNS})
        .where(F.col("trip_count") > 0)
        .withColumnRenamed("file_month", "as_of_month")
        .select(
            "as_of_month",
            "hour_of_day",
            "trip_count",
            *mean_exprs("fare", "distance", "duration"),
        )
    )
