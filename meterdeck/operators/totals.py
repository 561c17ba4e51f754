"""Additive trip counts and sums shared by the reports.

Trips are partially aggregated on the map side, so a report shuffles only a few rows per task
regardless of skew. Means are computed last, which gives every trip the same weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import round_mean
from meterdeck.operators.joins import select_zone_lookup

_MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_mins",
}
TOTAL_COLUMNS = ("trip_count", *(f"{measure}_sum" for measure in _MEASURES))


def trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `trip_count`, `fare_sum`, `distance_sum` and `duration_sum` per key. Spark prunes the unused ones."""
    measure_sums = [
        F.sum(column).alias(f"{measure}_sum") for measure, column in _MEASURES.items()
    ]
    return trips.groupBy(*keys).agg(F.count("*").alias("trip_count"), *measure_sums)


def sum_exprs(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals.groupBy(*keys).agg(*sum_exprs(*TOTAL_COLUMNS))


def with_pickup_names(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `zone` and `borough` to rows aggregated by `pulocationid`, leaving out unlisted locations."""
    return totals.join(
        select_zone_lookup(zones, "pulocationid", "zone", "borough"), "pulocationid"
    )


def mean(measure: str) -> Column:
    """Return the mean of `fare`, `distance` or `duration`, aliased as `avg_<measure>`."""
    return (F.col(f"{measure}_sum") / F.col("trip_count")).alias(f"avg_{measure}")


def mean_exprs(*measures: str) -> list[Column]:
    return [mean(measure) for measure in measures]


def rounded_mean_exprs(*measures: str) -> list[Column]:
    return [round_mean(mean(measure)).alias(f"avg_{measure}") for measure in measures]
