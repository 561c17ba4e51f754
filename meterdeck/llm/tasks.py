"""Helpers for running Arrow functions in Spark tasks, with checkpoints and skew-aware joins between steps.

Each `work` function returns its result as a dictionary of columns, which is cast to the declared schema.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterdeck.llm.arrays import run_offsets
from meterdeck.operators.candidates import filter_candidates
from meterdeck.operators.joins import fits_in_broadcast, join_lookup, join_salted
from meterdeck.sources import files
from meterdeck.sources.scratch import materialize, scratch_folder

MAX_BROADCAST_BYTES = 8 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 32
_ROWS_PER_BATCH = 1024


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and have Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return materialize(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a flat lookup table with few rows per key. Broadcast it if under 8 MB, otherwise salt the hot keys."""
    return join_lookup(rows, lookup, keys, how, nulls_match, MAX_BROADCAST_BYTES)


def bloom_filtered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a selective inner `broadcast_or_salted_join`. If it must shuffle, a Bloom filter drops most unmatched rows first."""
    if fits_in_broadcast(lookup, MAX_BROADCAST_BYTES):
        return rows.join(F.broadcast(lookup), list(keys))
    return join_salted(
        checkpoint_and_clean_shuffle(filter_candidates(rows, lookup, keys)),
        lookup,
        keys,
    )


def salt_by_load(
    stored: DataFrame,
    requests: DataFrame,
    key: str,
    sender: Column | str,
    load: Column,
    max_load: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides to cap the total request `load` per key and salt at roughly `max_load`.

    Requests are salted by a hash of `sender`. Stored rows are replicated per salt, or dropped if their key has no requests.
    """
    salt_counts = checkpoint_and_clean_shuffle(
        requests.groupBy(key).agg(F.ceil(F.sum(load) / max_load).alias("salts"))
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return (
        broadcast_or_salted_join(stored, salt_counts, [key])
        .withColumn("salt", exploded_salts)
        .drop("salts"),
        broadcast_or_salted_join(requests, salt_counts, [key])
        .withColumn("salt", F.pmod(F.xxhash64(sender), "salts"))
        .drop("salts"),
    )


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so it only needs to be installed where the job is submitted."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = scratch_folder(spark, package_dir.name) + ".zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _resolve_schemas(
    rows: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` to the batches of each partition."""
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)

    def process_partition(batches):
        for columns in work(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, spark_schema)


def map_rows(
    rows: DataFrame, work: Callable[[dict], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Flat-map `work` over the rows, producing zero or more output rows per input row."""
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)

    def process_partition(batches):
        output_rows = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in work(row)
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `work` to each group. The caller must choose keys that bound the group size."""
    spark_schema, arrow_schema = _resolve_schemas(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(work(group), arrow_schema), spark_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], dict],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup `left` and `right` by `keys` and apply `work` for each key present on either side."""
    spark_schema, arrow_schema = _resolve_schemas(left, schema)
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides derive from the same DataFrame.
    cogrouped = (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            work(left_group, right_group), arrow_schema
        ),
        spark_schema,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows, in order, into tables with at most `max_bytes` of `text`, not counting each table's last row."""
    pending, current_table_id, total_bytes = [], 0, 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        table_ids = (total_bytes + np.cumsum(row_sizes) - row_sizes) // max_bytes
        total_bytes += row_sizes.sum()
        offsets = run_offsets(table_ids)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            if table_ids[start] != current_table_id:
                yield pa.Table.from_batches(pending)
                pending, current_table_id = [], table_ids[start]
            pending.append(batch.slice(start, stop - start))
    if pending:
        yield pa.Table.from_batches(pending)
