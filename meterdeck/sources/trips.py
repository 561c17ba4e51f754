"""Parquet I/O for raw trips and published clean trips."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.operators.deliveries import union_with_schema_merge
from meterdeck.operators.skew import SizeStats, repartition_for_write
from meterdeck.schema import CHECKED_COLUMNS
from meterdeck.sources import files

MAX_ROWS_PER_FILE = 20_000_000


def scans_by_schema(
    spark: SparkSession, path: str, selected_files: Sequence[str] | None = None
) -> list[DataFrame]:
    """Read the raw files at `path`, or just `selected_files`, as one scan per group with mergeable schemas.

    Raise `ValueError` if a column required for cleaning is missing.
    """
    reader = spark.read.option("mergeSchema", True)
    if (
        selected_files
        and not files.is_file(spark, path)
        and files.list_names(spark, path)
    ):
        reader = reader.option("basePath", path)
    try:
        scan = (
            reader.parquet(*map(files.literal, selected_files))
            if selected_files
            else reader.parquet(path)
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        file_paths = selected_files or sorted(
            map(unquote, spark.read.format("binaryFile").load(path).inputFiles())
        )
        midpoint = len(file_paths) // 2
        return scans_by_schema(spark, path, file_paths[:midpoint]) + scans_by_schema(
            spark, path, file_paths[midpoint:]
        )
    actual_columns = {name.lower() for name in scan.columns}
    missing_columns = [name for name in CHECKED_COLUMNS if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"The trips in {path} lack the columns {', '.join(missing_columns)}"
        )
    return [scan]


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trips with all source columns. Where schemas differ, missing columns are null and types are widened."""
    return union_with_schema_merge(scans_by_schema(spark, path))


def write_processed_trips(
    trips: DataFrame,
    folder: str,
    partition_by: Sequence[str] = ("hour_of_day",),
    sizes: Collection[SizeStats] | None = None,
) -> None:
    """Overwrite `folder` with partitioned Parquet in large files, splitting skewed partitions across several tasks.

    To minimize task memory, read `trips` in a session from `create_publishing_session`. Partition sizes are computed
    first unless `sizes` is provided.
    """
    repartitioned_df = repartition_for_write(trips, *partition_by, sizes=sizes)
    writer = repartitioned_df.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).parquet(folder, mode="overwrite")
    if all(
        name.startswith(("_", "."))
        for name in files.list_names(trips.sparkSession, folder)
    ):
        # An empty partitioned write produces no data files, but readers need one to infer the schema.
        trips.where(F.lit(False)).write.parquet(folder, mode="append")


def read_processed_trips(spark: SparkSession, *folders: str) -> DataFrame:
    """Read trips from one or more published folders or glob patterns. Folders with the same schema share one scan.

    `hour_of_day` comes from partition discovery, so filters on it benefit from partition pruning.
    """
    # Without this option, Spark rejects hour partitions under different parent folders.
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    matched_paths = [
        path for pattern in folders for path in files.glob_paths(spark, pattern)
    ]
    if len(matched_paths) <= 1 or any(
        files.is_file(spark, path) for path in matched_paths
    ):
        return reader.parquet(*folders)
    folders_by_schema = defaultdict(list)
    for folder in map(files.literal, matched_paths):
        folders_by_schema[reader.parquet(folder).schema].append(folder)
    return union_with_schema_merge(
        [reader.parquet(*group) for group in folders_by_schema.values()]
    )


def verify_output(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the row count and column names of a published folder."""
    output_df = read_processed_trips(spark, folder)
    return output_df.agg(
        F.count("*").alias("row_count"),
        F.lit(",".join(output_df.columns)).alias("column_names"),
    )
