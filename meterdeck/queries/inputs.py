"""Helpers that read and prepare query inputs from the datasets in a data directory."""

import zlib

from pyspark.sql import DataFrame, SparkSession

from meterdeck.models.fare import fit_training_split, save_fare_model, split_model_rows
from meterdeck.operators.cleaning import clean_trips
from meterdeck.plans.monthly import load_months
from meterdeck.schema import DATASET_SCHEMAS
from meterdeck.session import create_publishing_session
from meterdeck.sources import files
from meterdeck.sources.catalog import create_database
from meterdeck.sources.csv_files import write_zones
from meterdeck.sources.scratch import checkpoint_root, scratch_folder
from meterdeck.sources.trips import read_raw_trips, write_processed_trips


def path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(path(data_dir, name))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips with the schema inferred from the files, so extra columns are preserved."""
    return read_raw_trips(spark, path(data_dir, "trips"))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(raw(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "zones")


def prepare_published_trips(spark: SparkSession, data_dir: str) -> str:
    """Write the clean trips, partitioned by hour, to a new scratch folder and return its path."""
    folder = scratch_folder(spark, "trips")
    write_processed_trips(trips(create_publishing_session(spark), data_dir), folder)
    return folder


def prepare_monthly_trips(spark: SparkSession, data_dir: str) -> str:
    """Write the clean trips, partitioned by month and hour, to a new scratch folder and return its path."""
    root = scratch_folder(spark, "months")
    load_months(spark, path(data_dir, "trips"), root)
    return root


def prepare_lookup_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the zone lookup as CSV to a new scratch folder and return its path."""
    folder = scratch_folder(spark, "lookup")
    write_zones(zones(spark, data_dir), folder)
    return folder


def prepare_fare_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the fare model on the training set, save it to a new scratch folder and return its path."""
    folder = scratch_folder(spark, "fare-model")
    save_fare_model(
        fit_training_split(split_model_rows(trips(spark, data_dir))), folder
    )
    return folder


def scratch_database(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Create or reuse a database per query and data directory, outside the session's warehouse; return its name.

    Its external `trips` table is dropped, because each run publishes to a new folder.
    """
    name = f"meterdeck_{purpose}_{zlib.crc32(data_dir.encode()):08x}"
    create_database(spark, name, files.join(checkpoint_root(spark), name))
    spark.sql(f"DROP TABLE IF EXISTS {name}.trips")
    return name
