"""Exploratory profiling jobs to run first on a new delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterdeck.operators import cleaning, profiling
from meterdeck.plans.support import show
from meterdeck.schema import CHECKED_COLUMNS
from meterdeck.sources.csv_files import read_zones
from meterdeck.sources.trips import read_raw_trips


def profile_delivery(spark: SparkSession, raw_path: str, lookup_path: str) -> None:
    """Log the shape, types, null counts, first rows and distributions of raw trips, and a zone lookup summary."""
    raw = read_raw_trips(spark, raw_path)
    zones = read_zones(spark, lookup_path)
    show("Shape", profiling.table_shape(raw))
    show("Types", profiling.column_types(raw), len(raw.columns))
    show("Missing values", profiling.null_counts(raw), len(raw.columns))
    show(
        "Earliest trips",
        profiling.get_first_rows(raw.select(*CHECKED_COLUMNS), 3, CHECKED_COLUMNS),
    )
    show("Measures", profiling.describe_numeric(raw))
    show("Rows left by cleaning", cleaning.cleaning_funnel(raw))
    show("Zone lookup", zones.orderBy("locationid"), 20)
    show("Boroughs", profiling.summarize_lookup_boroughs(zones).orderBy("borough"))


def list_values(
    spark: SparkSession, table_path: str, columns: Sequence[str]
) -> DataFrame:
    """Count rows per distinct value of the given columns, to expose unexpected codes and spellings."""
    return profiling.distinct_values(
        spark.read.option("mergeSchema", True).parquet(table_path), *columns
    )
