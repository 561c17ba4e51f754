"""Jobs that ingest raw deliveries: publish clean trips, quarantine rejected ones and resolve schema drift."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import (
    PREVIEW_COLUMNS,
    clean_trips,
    cleaning_funnel,
    rejected_trips,
)
from meterdeck.operators.deliveries import (
    SchemaChange,
    conform_deliveries,
    detect_schema_drift,
)
from meterdeck.operators.skew import SizeStats, write_bucket
from meterdeck.plans.support import log, require_equal_counts, show
from meterdeck.session import create_publishing_session
from meterdeck.sources import files
from meterdeck.sources.trips import read_raw_trips, verify_output, write_processed_trips


@dataclass(frozen=True)
class PublishResult:
    """Row counts at each cleaning stage, and the column names read back from the output."""

    raw_rows: int
    after_field_rules: int
    clean_rows: int
    column_names: str


def _collect_funnel_and_sizes(
    raw: DataFrame, key: str, limits: Limits
) -> tuple[list[int], list[SizeStats]]:
    """Collect row counts per cleaning stage and clean trip size statistics per hash bucket of `key`, in one scan."""
    tagged_df = raw.withColumn("_origin", F.spark_partition_id())
    partition_bounds = {
        "first_origin": F.min("_origin"),
        "last_origin": F.max("_origin"),
    }
    bucket_stats = cleaning_funnel(
        tagged_df, write_bucket(key).alias("bucket"), limits=limits, **partition_bounds
    ).collect()
    totals = [
        sum(row[stage] for row in bucket_stats)
        for stage in ("raw_rows", "after_field_rules", "clean_rows")
    ]
    sizes = [
        SizeStats(row.bucket, row.clean_rows, row.first_origin, row.last_origin)
        for row in bucket_stats
    ]
    return totals, [size for size in sizes if size.n_rows]


def publish(raw: DataFrame, folder: str, limits: Limits = Limits()) -> PublishResult:
    """Overwrite `folder` with the clean trips of `raw`, partitioned by hour, and verify the output row count.

    The counts come from the narrow scan that also sizes the write. Metrics observed during the write would be
    double-counted if tasks were retried after an executor loss, causing a spurious validation failure.
    """
    funnel, sizes = _collect_funnel_and_sizes(raw, "hour_of_day", limits)
    raw_rows, _, clean_rows = funnel
    log.info(
        "%d raw rows, %d after the field rules, %d clean, %d removed",
        *funnel,
        raw_rows - clean_rows
    )
    trips = clean_trips(raw, limits)
    show("Clean trips", trips.select(*PREVIEW_COLUMNS), 5)

    write_processed_trips(trips, folder, ["hour_of_day"], sizes)
    output_stats = verify_output(raw.sparkSession, folder).first()
    log.info("%s holds %d rows with the columns %s", folder, *output_stats)
    require_equal_counts(clean_rows=clean_rows, stored_rows=output_stats.row_count)
    return PublishResult(*funnel, output_stats.column_names)


def publish_clean_trips(
    spark: SparkSession, raw_path: str, folder: str, limits: Limits = Limits()
) -> PublishResult:
    """Validate the raw trips at a path and publish the clean ones as Parquet partitioned by pickup hour."""
    files.require_replaceable(spark, folder, raw_path)
    return publish(
        read_raw_trips(create_publishing_session(spark), raw_path), folder, limits
    )


def quarantine_rejected_trips(
    spark: SparkSession, raw_path: str, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Overwrite `folder` with the rejected rows and their rejection reasons, and return the stored rows."""
    files.require_replaceable(spark, folder, raw_path)
    raw = read_raw_trips(spark, raw_path)
    rejected_trips(raw, limits).write.parquet(folder, mode="overwrite")

    quarantined = spark.read.parquet(folder)
    funnel = cleaning_funnel(raw, limits=limits).first()
    rejected_rows = quarantined.count()
    log.info(
        "%d of %d raw rows are in quarantine in %s",
        rejected_rows,
        funnel.raw_rows,
        folder,
    )
    require_equal_counts(
        raw_rows=funnel.raw_rows,
        clean_and_rejected_rows=funnel.clean_rows + rejected_rows,
    )
    return quarantined


def conform_trip_deliveries(
    spark: SparkSession, paths: Mapping[str, str], folder: str
) -> list[SchemaChange]:
    """Overwrite `folder` with the deliveries conformed to one schema, and report schema drift from the first one."""
    files.require_replaceable(spark, folder, *paths.values())
    deliveries = {name: spark.read.parquet(path) for name, path in paths.items()}
    schema_changes = detect_schema_drift(deliveries)
    for change in schema_changes:
        log.info("In %s, column %s is %s: expected %s, found %s", *change)
    conform_deliveries(deliveries).write.parquet(folder, mode="overwrite")
    return schema_changes
