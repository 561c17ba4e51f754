"""Jobs that report on the published trips."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.operators import reports
from meterdeck.operators.ranking import ascending, order_by_count_desc
from meterdeck.operators.totals import roll_up, trip_totals
from meterdeck.sources import files
from meterdeck.sources.csv_files import export_report_csv, read_report_csv, read_zones
from meterdeck.sources.scratch import materialize
from meterdeck.sources.trips import read_processed_trips

# Maps each report's folder name to the CSV column names and types that the dashboards expect.
REPORT_FILES = {
    "trips_by_hour": {
        "hour_of_day": "int",
        "trip_count": "bigint",
        "avg_fare": "double",
        "avg_distance": "double",
        "avg_duration": "double",
    },
    "top_pickup_zones": {
        "Zone": "string",
        "Borough": "string",
        "pickup_count": "bigint",
        "avg_fare": "double",
    },
    "borough_summary": {
        "Borough": "string",
        "trip_count": "bigint",
        "avg_fare": "double",
        "avg_distance": "double",
    },
}

TRIPS_BY_HOUR_AND_LOCATION = """
    SELECT hour_of_day, pulocationid, count(*) AS trip_count,
           avg(fare_amount) AS avg_fare, avg(speed_mph) AS avg_speed
    FROM IDENTIFIER(:table)
    WHERE hour_of_day BETWEEN :first_hour AND :last_hour
    GROUP BY hour_of_day, pulocationid
"""


def export_dashboard_reports(
    spark: SparkSession,
    trip_folder: str,
    lookup_path: str,
    export_folder: str,
    top_zones: int = 50,
    infer_lookup: bool = False,
) -> None:
    """Write the hourly, top-zone and borough reports as one sorted CSV file each, from one scan."""
    for name in REPORT_FILES:
        files.require_replaceable(
            spark, files.join(export_folder, name), trip_folder, lookup_path
        )
    zones = read_zones(spark, lookup_path, infer_lookup)
    totals = materialize(
        trip_totals(
            read_processed_trips(spark, trip_folder), "hour_of_day", "pulocationid"
        )
    )
    exports = {
        "trips_by_hour": (
            reports.hourly_report(roll_up(totals, "hour_of_day")),
            ascending("hour_of_day"),
        ),
        "top_pickup_zones": (
            reports.top_zone_report(totals, zones, top_zones),
            order_by_count_desc("pickup_count", "zone", "borough"),
        ),
        "borough_summary": (
            reports.borough_report(totals, zones),
            order_by_count_desc("trip_count", "borough"),
        ),
    }
    for name, (report, sort_order) in exports.items():
        columns = [F.col(header.lower()).alias(header) for header in REPORT_FILES[name]]
        export_report_csv(
            report.select(*columns), files.join(export_folder, name), sort_order
        )


def read_dashboard_reports(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read and union the three report files. Columns missing from a report are null."""

    def read_report(name: str, column_types: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{header} {data_type}" for header, data_type in column_types.items()
        )
        report = read_report_csv(spark, files.join(export_folder, name), schema)
        column_mapping = {header: header.lower() for header in column_types} | {
            "pickup_count": "trip_count"
        }
        return report.withColumnsRenamed(column_mapping).withColumn(
            "report", F.lit(name)
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union,
        [
            read_report(name, column_types)
            for name, column_types in REPORT_FILES.items()
        ],
    ).select(
        "report",
        "position",
        "hour_of_day",
        "zone",
        "borough",
        "trip_count",
        "avg_fare",
        "avg_distance",
        "avg_duration",
    )


def zone_analysis_report(
    spark: SparkSession,
    trip_folder: str,
    lookup_path: str,
    top_zones: int = 10,
    infer_lookup: bool = False,
) -> DataFrame:
    """Return the top pickup zones and trip counts per borough for a published folder."""
    zones = read_zones(spark, lookup_path, infer_lookup)
    return reports.zone_analysis(
        read_processed_trips(spark, trip_folder), zones, top_zones
    )


def trips_between_hours(
    spark: SparkSession, table: str, first_hour: int = 16, last_hour: int = 19
) -> DataFrame:
    """Return trip count, mean fare and mean speed per hour and pickup location. Other hours' partitions are pruned."""
    parameters = {"table": table, "first_hour": first_hour, "last_hour": last_hour}
    return spark.sql(TRIPS_BY_HOUR_AND_LOCATION, args=parameters)
