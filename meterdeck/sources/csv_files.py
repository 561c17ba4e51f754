"""CSV readers and writers for the zone lookup and the dashboard reports.

Both use the standard dialect: a header row, quotes escaped by doubling, literal backslashes and no
whitespace trimming. Nulls are written as empty fields and empty strings as `""`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from meterdeck.schema import ZONE_NAME_COLUMNS, ZONE_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads `""` as null unless `nullValue` is set to something else; empty fields stay null regardless.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(path, schema=schema, mode="FAILFAST", enforceSchema=False)


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with lowercased column names, inferring types from all rows for columns not in `ZONE_SCHEMA`."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    inferred_types = {
        name: "bigint" if dtype == "int" else dtype
        for name, dtype in reader.csv(path, inferSchema=True).dtypes
    }
    declared_types = dict(field.split() for field in ZONE_SCHEMA.split(","))
    fields = [
        StructField(name, DataType.fromDDL(declared_types.get(name.lower(), dtype)))
        for name, dtype in inferred_types.items()
    ]
    return reader.csv(path, schema=StructType(fields), enforceSchema=False).toDF(
        *map(str.lower, inferred_types)
    )


def read_zones(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the zone lookup with its declared types. `N/A` stays a string; an invalid header or ID fails the read.

    Duplicate IDs also fail, because every report would double-count their trips. With `infer`, columns may appear
    in any order, extra columns are kept with inferred types, and empty strings are read as null.
    """
    zones = (
        _read_with_inferred_schema(spark, path)
        if infer
        else _read_csv(spark, path, ZONE_SCHEMA)
    )
    duplicate = zones.groupBy("locationid").count().where(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"{path} lists location {duplicate.locationid} more than once")
    return zones


def write_zones(zones: DataFrame, folder: str) -> None:
    """Overwrite `folder` with the zone lookup in the format that `read_zones` expects."""
    renamed_df = zones.select("locationid", *ZONE_NAME_COLUMNS).toDF(
        "LocationID", "Borough", "Zone", "service_zone"
    )
    renamed_df.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def export_report_csv(
    report: DataFrame, folder: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite `folder` with one sorted CSV file. Intended for aggregated reports, as a single task writes it."""
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_report_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an exported report, adding each data row's 1-based `position` in the file."""
    # A multiline CSV file is not splittable, so the generated IDs are consecutive row numbers.
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return _read_csv(spark, folder, schema).select(position.alias("position"), "*")
