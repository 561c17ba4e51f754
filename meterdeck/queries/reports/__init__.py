"""Queries for dashboard reports, headline metrics, and SQL over the trips table."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import joins, reports
from meterdeck.plans import dashboards, monthly, warehouse
from meterdeck.queries import inputs
from meterdeck.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY
from meterdeck.sources import catalog
from meterdeck.sources.scratch import scratch_folder

FARES_BY_HOUR_AND_PARTY_SIZE = """
    SELECT hour_of_day, passenger_count, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
           sum(fare_amount) / sum(trip_distance) AS fare_per_mile
    FROM trips
    GROUP BY hour_of_day, passenger_count
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean fare, distance and duration per pickup hour."""
    return reports.trips_by_hour(inputs.trips(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 zones by pickup count, with their mean fares."""
    return reports.top_pickup_zones(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, mean fare and mean distance per pickup borough."""
    return reports.borough_summary(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def top_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 zones by pickup count."""
    return reports.top_pickup_counts(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup borough."""
    return reports.trips_per_borough(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def export_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three dashboard CSV reports from the published trips and read their rows back."""
    trip_folder = inputs.prepare_published_trips(spark, data_dir)
    export_folder = scratch_folder(spark, "reports")
    dashboards.export_dashboard_reports(
        spark, trip_folder, inputs.prepare_lookup_csv(spark, data_dir), export_folder
    )
    return dashboards.read_dashboard_reports(spark, export_folder)


def zone_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the 10 busiest zones and all boroughs, using the published trips and the CSV zone lookup."""
    trip_folder = inputs.prepare_published_trips(spark, data_dir)
    return dashboards.zone_analysis_report(
        spark, trip_folder, inputs.prepare_lookup_csv(spark, data_dir)
    )


def refresh_hourly_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored summary and return the cumulative hourly report as of each delivery."""
    folder = scratch_folder(spark, "hourly-summary")
    monthly.refresh_hourly_summary(spark, inputs.path(data_dir, "trips"), folder)
    return monthly.hourly_report_history(spark, folder)


def query_trip_table_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered table with SQL for evening rush trips by hour and pickup location."""
    database = inputs.scratch_database(spark, data_dir, "rush")
    folder = inputs.prepare_published_trips(spark, data_dir)
    return dashboards.trips_between_hours(
        spark, catalog.register_trips_table(spark, database, "trips", folder)
    )


def ad_hoc_trip_sql(
    spark: SparkSession, data_dir: str, sql: str = FARES_BY_HOUR_AND_PARTY_SIZE
) -> DataFrame:
    """Run a SQL query against the registered `trips` table. Defaults to fares by hour and passenger count."""
    database = inputs.scratch_database(spark, data_dir, "sql")
    folder = inputs.prepare_published_trips(spark, data_dir)
    return warehouse.answer_sql(spark, folder, sql, database)


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with their pickup zone, borough and service zone, dropping unmatched trips."""
    enriched_df = joins.join_pickup_zone(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
    measures = ["trip_distance", "fare_amount", "trip_duration_mins", "hour_of_day"]
    return enriched_df.select(
        PICKUP_TIME,
        DROPOFF_TIME,
        *ROUTE_KEY,
        *measures,
        "zone",
        "borough",
        "service_zone"
    )


def pickup_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count and mean fare for each named zone."""
    return reports.pickup_zone_stats(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most trips."""
    return reports.busiest_hour(inputs.trips(spark, data_dir))


def highest_fare_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest mean fare."""
    return reports.highest_fare_hour(inputs.trips(spark, data_dir))


def top_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named zone with the most pickups."""
    return reports.top_pickup_location(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's percentage of all clean trips."""
    return reports.borough_share(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, the busiest and highest-fare hours, and the top zone and borough in a single scan."""
    return reports.headline_metrics(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir)
    )


def trip_pattern_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by borough, zone and hour, with subtotals and a grand total for drill-down."""
    return reports.trip_pattern_totals(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
