"""Exact distributed quantiles that avoid collecting a group's values in a single task.

Spark's `percentile` keeps all distinct values of a group in memory in a single task. This module
counts the values, computes cumulative counts with `RunningAggregate`, and uses a regular aggregation to
select the values whose rank range covers the target position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.operators.running import RunningAggregate
from meterdeck.sources.scratch import materialize


def unpivot_measures(df: DataFrame, measures: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot to long format (`keys`, `measure`, `value`) so that all measures are processed in one scan."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count occurrences of each `value` per `keys` and materialize the result."""
    return materialize(
        df.groupBy(*keys, "value").agg(F.count("*").alias("occurrences"))
    )


def rank_values(df: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct `value` per `keys` with its rank range in ascending order.

    Adds `occurrences`, `last_rank` (1-based), and the group's `value_count` and
    `value_sum`. Group the result by `keys` and aggregate with `quantile` or `value_at_rank`.
    """
    counts = value_counts(df, *keys).withColumn(
        "subtotal", F.col("value") * F.col("occurrences")
    )
    totals = {"value_count": "occurrences", "value_sum": "subtotal"}
    return (
        RunningAggregate(
            keys, [F.asc("value")], F.sum, {"last_rank": "occurrences"}, totals
        )
        .over(counts)
        .drop("subtotal")
    )


def value_at_rank(rank: Column) -> Column:
    """Build an aggregate over `rank_values` output that returns the value at a 1-based rank."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))


def quantile(probability: float) -> Column:
    """Build an aggregate over `rank_values` output that linearly interpolates the value at position p * (n - 1)."""
    position = (F.col("value_count") - 1) * probability
    lower = value_at_rank(F.floor(position) + 1)
    upper = value_at_rank(F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))
