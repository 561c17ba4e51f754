"""Running aggregates over groups of any size.

A plain window sorts each group in one task. Large groups are therefore split into ordered slices, each
initialized with the aggregate of the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 2_000_000
MAX_RANGES = 100_000


def fits_in_window(row_count: int | None) -> bool:
    return (row_count or 0) <= MAX_ROWS_PER_WINDOW


@dataclass(frozen=True)
class RunningAggregate:
    """Applies `F.sum`, `F.min` or `F.max` partitioned by `keys`, adding one column per `new name: source` entry.

    `so_far` columns are cumulative up to the current row in `order`; `overall` columns cover the whole group.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    combine: Callable[[str], Column]
    so_far: Mapping[str, str]
    overall: Mapping[str, str] = field(default_factory=dict)

    def over(self, df: DataFrame) -> DataFrame:
        """Add the aggregates, range partitioning only if a group is too large for one window. Reads `df` twice."""
        group_sizes = df.groupBy(*self.keys).agg(F.count("*").alias("size"))
        max_group_size, total_rows = group_sizes.agg(
            F.max("size"), F.sum("size")
        ).first()
        if fits_in_window(max_group_size):
            return self.over_small_groups(df)

        # The input partition ID breaks ties, so even a run of identical rows can be split.
        partitioned_df = df.withColumn(
            "_origin", F.spark_partition_id()
        ).repartitionByRange(
            min(2 * math.ceil(total_rows / MAX_ROWS_PER_WINDOW), MAX_RANGES),
            *self.keys,
            *self.order,
            "_origin",
        )
        # Range bounds are sampled and the slices are read twice, so materialize to keep the bounds stable.
        sliced_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id()).drop("_origin")
        )
        return self.over_slices(sliced_df, F.col("_range")).drop("_range")

    def over_small_groups(self, df: DataFrame) -> DataFrame:
        """Add the aggregates with one shuffle and one task per group. Group sizes must be bounded."""
        group_window = Window.partitionBy(*self.keys)
        running_window = group_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_exprs = {
            name: self.combine(source).over(running_window)
            for name, source in self.so_far.items()
        }
        overall_exprs = {
            name: self.combine(source).over(group_window)
            for name, source in self.overall.items()
        }
        return df.withColumns(running_exprs | overall_exprs)

    def over_slices(self, df: DataFrame, slice_id: Column) -> DataFrame:
        """Add the aggregates with one task per slice. `slice_id` must not decrease along `order`. Reads `df` twice."""
        source_columns = {
            name: F.col(source)
            for name, source in {**self.so_far, **self.overall}.items()
        }
        sliced_df = df.withColumns({"_slice": slice_id, **source_columns})
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        initial_values = (
            sliced_df.groupBy(*self.keys, "_slice")
            .agg(*[self.combine(name).alias(name) for name in source_columns])
            .withColumns(
                {
                    name: self.combine(name).over(preceding_window)
                    for name in self.so_far
                }
            )
            .withColumns(
                {name: self.combine(name).over(group_window) for name in self.overall}
            )
            .withColumn("_is_opening", F.lit(True))
        )

        running_window = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy(F.asc_nulls_last("_is_opening"), *self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            sliced_df.unionByName(initial_values, allowMissingColumns=True)
            .withColumns(
                {name: self.combine(name).over(running_window) for name in self.so_far}
            )
            .withColumns(
                {name: F.first(name).over(running_window) for name in self.overall}
            )
            .where(F.col("_is_opening").isNull())
            .drop("_slice", "_is_opening")
        )
