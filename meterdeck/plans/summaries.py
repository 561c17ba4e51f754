"""Jobs that write trip sketches and query them without rescanning the trips.

Sketches are mergeable, so each delivery can be summarised into its own folder and any set of
these folders read together with a glob pattern.
"""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import sketches


def store_duration_sketches(trips: DataFrame, folder: str) -> None:
    """Write a sketch of trip durations per delivery and pickup location to a new folder."""
    sketches.duration_sketches(trips).write.parquet(folder)


def read_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail duration quantiles per pickup location from stored sketches."""
    return sketches.duration_quantiles(spark.read.parquet(folder))


def store_route_sketches(trips: DataFrame, folder: str) -> None:
    """Write a sketch of each day's distinct routes to a new folder."""
    sketches.route_sketches(trips).write.parquet(folder)


def read_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored sketches."""
    return sketches.distinct_routes(spark.read.parquet(folder))
