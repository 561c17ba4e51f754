"""Queries for origin-destination flows, travel times, and route network analysis."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import network, routes
from meterdeck.queries import inputs


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 busiest routes with their zone names, mean fare and mean duration."""
    return routes.top_routes(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough origin-destination matrix, with trip shares and mean fares."""
    return routes.borough_flow_matrix(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of taxis per zone and hour of day."""
    return routes.zone_net_flow(inputs.trips(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips to and from each airport by hour, with their share of that hour's fares."""
    return routes.airport_trip_summary(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def borough_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion by comparing each borough's hourly median speed with its all-day median."""
    return routes.borough_hour_speeds(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical and upper-percentile travel times and the typical fare for each route."""
    return routes.route_travel_times(inputs.trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that pass the cleaning rules but are outliers for their route."""
    return routes.route_fare_outliers(inputs.trips(spark, data_dir))


def flat_fare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes where most trips have the same fare, indicating flat-rate rather than metered pricing."""
    return routes.flat_fare_routes(inputs.trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by random-walk centrality in the trip graph."""
    return network.zone_flow_rank(inputs.trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected locations, including pairs with no direct trip."""
    return network.fastest_zone_paths(inputs.trips(spark, data_dir))
