"""Queries on demand hotspots, seasonality and trends, fleet requirements and earnings."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import demand, earnings, fleet
from meterdeck.queries import inputs


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones in each borough."""
    return demand.top_zones_per_borough(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones per hour, with each zone's demand in that hour relative to baseline."""
    return demand.top_zones_per_hour(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mean fares for every weekday and hour combination, for a heat map."""
    return demand.weekday_hour_demand(inputs.trips(spark, data_dir))


def daily_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and fares per borough, with a seven-day moving average and the count a week earlier."""
    return demand.daily_borough_trend(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's pickup count and rank between consecutive monthly deliveries."""
    return demand.zone_month_over_month(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a location's pickup count is far above its baseline."""
    return demand.demand_spikes(inputs.raw(spark, data_dir))


def zone_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings per occupied hour and per mile, by location and hour."""
    return earnings.zone_hour_earnings(inputs.trips(spark, data_dir))


def tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rates by pickup borough and payment type."""
    return earnings.tip_rates(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and fares by distance band."""
    return earnings.fare_by_distance_band(inputs.trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait from a drop-off to the next pickup, per location and hour."""
    return fleet.wait_for_next_pickup(inputs.trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on the required fleet size."""
    return fleet.peak_trips_in_progress(inputs.trips(spark, data_dir))
