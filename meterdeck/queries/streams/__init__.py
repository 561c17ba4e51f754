"""Streaming queries, each of which processes all available files in a dataset and then stops."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.models.evaluation import converged_model
from meterdeck.models.fare import save_fare_model
from meterdeck.queries import inputs
from meterdeck.schema import CLEAN_TRIP_SCHEMA
from meterdeck.sources.scratch import scratch_folder
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming import (
    closing_hours,
    ingest,
    live_reports,
    model_monitor,
    spells,
)
from meterdeck.streaming.feed import FileStreamSource


def _create_source_and_output_folder(
    spark: SparkSession, data_dir: str, dataset: str = "trips"
) -> tuple[FileStreamSource, str]:
    return FileStreamSource(
        inputs.path(data_dir, dataset), scratch_folder(spark, "progress")
    ), scratch_folder(spark, "stream")


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips as their files arrive and append them to an hour-partitioned folder."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    ingest.append_clean_trips(spark, source, output_folder)
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(output_folder)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, regardless of how late the duplicates arrive."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    ingest.append_distinct_trips(spark, source, output_folder)
    return VersionedTable(spark, output_folder).read()


def stream_upsert_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each resent trip, handling duplicate and out-of-order records."""
    source, output_folder = _create_source_and_output_folder(
        spark, data_dir, "resent_trips"
    )
    ingest.upsert_resent_trips(spark, source, output_folder)
    return VersionedTable(spark, output_folder).read()


def stream_score_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming fare request once with the saved fare model."""
    source, output_folder = _create_source_and_output_folder(
        spark, data_dir, "fare_requests"
    )
    ingest.append_scored_requests(
        spark, source, output_folder, inputs.prepare_fare_model(spark, data_dir)
    )
    return spark.read.parquet(output_folder)


def stream_fare_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the converged fare model's daily prediction errors by joining incoming requests and charges."""
    (source, output_folder), model_path = _create_source_and_output_folder(
        spark, data_dir, "fare_requests"
    ), scratch_folder(spark, "fare-model")
    save_fare_model(converged_model(inputs.trips(spark, data_dir)), model_path)
    model_monitor.monitor_fare_model(
        spark, source, inputs.path(data_dir, "charged_fares"), output_folder, model_path
    )
    return model_monitor.read_model_errors(spark, output_folder)


def stream_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly report as trip files arrive."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    live_reports.update_trips_by_hour(spark, source, output_folder)
    return VersionedTable(spark, output_folder).read()


def stream_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top 50 pickup zones as trip files arrive."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    live_reports.update_top_pickup_zones(
        spark, source, output_folder, inputs.zones(spark, data_dir)
    )
    return VersionedTable(spark, output_folder).read()


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per borough over one-hour windows that slide every 15 minutes."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    live_reports.update_borough_windows(
        spark, source, output_folder, inputs.zones(spark, data_dir)
    )
    return VersionedTable(spark, output_folder).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the row rejection rate per meter vendor and day as raw files arrive."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    live_reports.update_quality_counts(spark, source, output_folder)
    return live_reports.read_quality_report(spark, output_folder)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per location, with a maximum gap of 10 minutes."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    spells.update_busy_spells(spark, source, output_folder)
    return spells.read_busy_spells(spark, output_folder)


def stream_close_hours_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly pickups per location, reported as finalized (after 48 hours), still open, or quarantined."""
    source, output_folder = _create_source_and_output_folder(spark, data_dir)
    closing_hours.close_hours(spark, source, output_folder)
    return closing_hours.read_hour_ledger(spark, output_folder)
