"""Deterministic ordering, top-k selection and share-of-total expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort by code point."""
    return [F.asc_nulls_last(name) for name in columns]


def order_by_count_desc(count_column: str, *tie_breakers: str) -> list[Column]:
    return [F.desc(count_column), *ascending(*tie_breakers)]


def order_report(report: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort an aggregated report and add a 1-based row number as `position`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return report.select(position.alias("position"), "*")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task emits only its local top `k`."""
    return order_report(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group with their `position`. Spark applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def total_over(measure: str, *keys: Column | str) -> Column:
    """Return a window sum of `measure` partitioned by `keys`, for use on aggregated tables."""
    return F.sum(measure).over(Window.partitionBy(*keys))


def share_within(measure: str, *keys: Column | str) -> Column:
    return F.col(measure) / total_over(measure, *keys)
