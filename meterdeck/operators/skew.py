"""Data skew handling: detect hot keys without counting every key, and distribute them across tasks."""

import math
import re
from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 4096
# Number of input partitions combined into one file per key, to avoid small files.
PARTITIONS_PER_FILE = 8
# A task buffers the rows that it sorts or groups. This many trips take about 200 MB.
MAX_ROWS_PER_TASK = 1_000_000


class SizeStats(NamedTuple):
    """Row count and input partition ID range for rows whose keys share a `write_bucket`."""

    bucket: int
    n_rows: int
    first_origin: int
    last_origin: int


def crowding(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a key's skew factor: its hash bucket's size relative to the mean, 1 for most keys and more for hot ones.

    This takes one scan of `df` and a count per bucket. The column can be used on any table with these keys.
    """
    # Equal numbers of different types hash differently, so cast other tables' keys to the types in `df`.
    typed_keys = [
        F.col(name).try_cast(data_type) for name, data_type in df.select(*keys).dtypes
    ]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = max(sum(bucket_sizes.values()), 1)
    skew_factors = [
        max(bucket_sizes.get(i, 0) * HASH_BUCKETS // total_rows, 1)
        for i in range(HASH_BUCKETS)
    ]
    return _constant_array(skew_factors)[bucket]


def write_bucket(*keys: Column | str) -> Column:
    """Return the hash bucket that `repartition_for_write` uses to distribute rows with these keys."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(HASH_BUCKETS))


def collect_key_sizes(df: DataFrame, key: Column) -> dict[str, SizeStats]:
    """Map each value of a low-cardinality key, cast to string, to its size statistics. This takes one scan."""
    sizes = _count_by(df, key).select(
        F.col("key").cast("string"), write_bucket("key"), *SizeStats._fields[1:]
    )
    return {value: SizeStats(*size) for value, *size in sizes.collect()}


def repartition_for_write(
    df: DataFrame,
    *keys: Column | str,
    sized_by: DataFrame | None = None,
    sizes: Collection[SizeStats] | None = None,
) -> DataFrame:
    """Repartition `df` so that a write partitioned by `keys` produces few files, in tasks of bounded size.

    One scan counts the rows per hash bucket of the keys. Small buckets share a task, and large ones are salted
    across enough tasks to limit each to about `MAX_ROWS_PER_TASK`, so task count grows rather than task size.
    If `df` is expensive to compute, pass `sized_by` to be counted instead. It must have the same keys and at
    least as many rows per key. Pass precomputed `sizes` to skip the scan.
    """
    bucket = write_bucket(*keys)
    if sizes is None:
        sizes = [
            SizeStats(*size)
            for size in _count_by(
                df if sized_by is None else sized_by, bucket
            ).collect()
        ]
    n_writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_offsets, task_counts, n_tasks = _assign_buckets_to_tasks(
        _bucket_totals(sizes), n_writers
    )
    # Salt on row values and input partition ID, so task retries are deterministic and duplicates still spread out.
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *hashable_columns),
        _constant_array(task_counts)[bucket],
    )
    return df.repartitionById(n_tasks, _constant_array(task_offsets)[bucket] + salt)


def _count_by(df: DataFrame, key: Column) -> DataFrame:
    keyed_df = df.select(key.alias("key"), F.spark_partition_id().alias("origin"))
    return keyed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"),
        F.min("origin").alias("first_origin"),
        F.max("origin").alias("last_origin"),
    )


def _bucket_totals(sizes: Collection[SizeStats]) -> list[tuple[int, int, int]]:
    """Return (bucket, row count, input partition span) sorted by bucket, merging keys that share a bucket."""
    totals = []
    for bucket, bucket_stats in groupby(sorted(sizes), key=lambda size: size.bucket):
        _, counts, min_partition_ids, max_partition_ids = zip(*bucket_stats)
        totals.append(
            (bucket, sum(counts), max(max_partition_ids) - min(min_partition_ids) + 1)
        )
    return totals


def _assign_buckets_to_tasks(
    sizes: Sequence[tuple[int, int, int]], n_writers: int
) -> tuple[list[int], list[int], int]:
    """Return each bucket's first task index and task count, and the total number of tasks.

    `sizes` holds (bucket, row count, input partition span). Even below the row limit, a bucket with more than
    1 / `n_writers` of the rows is split across up to `n_writers` / 3 tasks if it spans many input partitions.
    """
    target_rows = min(
        math.ceil(sum(size for _, size, _ in sizes) / n_writers), MAX_ROWS_PER_TASK
    )
    task_offsets = [0] * HASH_BUCKETS
    task_counts = [1] * HASH_BUCKETS
    n_tasks = 0
    free_capacity = 0
    for bucket, size, partition_span in sizes:
        tasks_for_balance = min(
            size / target_rows, partition_span / PARTITIONS_PER_FILE, n_writers / 3
        )
        task_counts[bucket] = math.ceil(
            max(size / MAX_ROWS_PER_TASK, tasks_for_balance)
        )
        if size > free_capacity:
            n_tasks = n_tasks + task_counts[bucket]
            free_capacity = target_rows
        task_offsets[bucket], free_capacity = (
            n_tasks - task_counts[bucket],
            free_capacity - size,
        )
    return task_offsets, task_counts, max(n_tasks, 1)


def _constant_array(values: Sequence[int]) -> Column:
    # A single string that is constant-folded into an array is much faster to plan than thousands of literals.
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
