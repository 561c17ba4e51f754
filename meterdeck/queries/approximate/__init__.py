"""Approximate queries using sketches and samples, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import sampling, sketches
from meterdeck.plans import summaries
from meterdeck.queries import inputs
from meterdeck.sources.scratch import scratch_folder


def approx_raw_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of raw fare, distance, passenger count and tip."""
    return sketches.approx_quartiles(inputs.raw(spark, data_dir))


def approx_zone_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration quantiles per pickup location from stored monthly sketches."""
    folder = scratch_folder(spark, "duration-sketches")
    summaries.store_duration_sketches(inputs.trips(spark, data_dir), folder)
    return summaries.read_duration_quantiles(spark, folder)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches."""
    folder = scratch_folder(spark, "route-sketches")
    summaries.store_route_sketches(inputs.trips(spark, data_dir), folder)
    return summaries.read_route_counts(spark, folder)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes (heavy hitters) without counting every route."""
    return sketches.frequent_routes(inputs.trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted stratified sample of up to 100 trips per pickup location."""
    return sampling.stratified_sample(inputs.trips(spark, data_dir))
