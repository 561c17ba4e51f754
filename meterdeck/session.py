"""SparkSession helpers. The CLI creates its own session; library functions accept any session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Pin the time zone so that timezone-aware timestamps yield the same pickup hours on every machine.
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs write small checkpoints in every micro-batch. Let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# 24 hourly partitions plus one, because a task that reaches this limit falls back to sorting its remaining rows.
MAX_OPEN_FILES = 25
# Trips are 10x larger in memory than in Parquet, and an aggregation or shuffle task may buffer its entire input.
MAX_SCAN_BYTES = 16 * 1024 * 1024


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` unless overridden in `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` as overrides, leaving other jobs in the same application unaffected."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(settings)).items():
        # `isModifiable` only covers Spark's own settings, but readers and writers also need Hadoop and Parquet ones.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def create_publishing_session(spark: SparkSession) -> SparkSession:
    """Clone the session to bound task memory when reading trips for a write partitioned by hour or month.

    Shuffling to hundreds of writers buffers a task's entire input, so input splits are capped at `MAX_SCAN_BYTES`,
    rounded to whole row groups. Concurrent writers send rows directly to each partition's file without sorting.
    """
    scan_bytes = min(
        _size_in_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")),
        MAX_SCAN_BYTES,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    }
    return clone_session(spark, settings)


def _size_in_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
