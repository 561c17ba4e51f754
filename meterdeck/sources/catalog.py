"""SQL access to the published trips."""

import re
import threading
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.schema import CHECKED_COLUMNS, CLEAN_TRIP_SCHEMA, DERIVED_COLUMNS
from meterdeck.sources import files
from meterdeck.sources.trips import read_processed_trips

TABLE_COLUMNS = (*CHECKED_COLUMNS, *DERIVED_COLUMNS)

_METADATA_STATEMENT_PATTERN = re.compile(
    r"(\s|--.*\n)*(DESC|DESCRIBE|SHOW|EXPLAIN)\s", re.IGNORECASE
)
# The current database is session-wide state, so only one thread at a time may switch it.
_DATABASE_SWITCH_LOCK = threading.Lock()


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, folder: str) -> str:
    escaped_path = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create the database if it does not exist, in `folder` if given or else in the session's warehouse."""
    location = _location_clause(spark, folder) if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Sync the catalog's partition metadata with the hour partitions on disk."""
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def register_trips_table(
    spark: SparkSession, database: str, table: str, folder: str
) -> str:
    """Register an external table over a published folder and return its quoted, qualified name.

    No data is copied, and dropping the table leaves the files in place. Column types come from the files, so
    64-bit IDs are not truncated. Subsequent calls only sync the partitions.
    """
    qualified_name = _quote_identifier(database, table)
    if not _is_table_registered(spark, database, qualified_name, folder):
        _list_hour_partitions(spark, folder)
        _create_external_table(
            spark,
            qualified_name,
            read_processed_trips(spark, folder).select(*TABLE_COLUMNS),
            "hour_of_day",
            folder,
        )
    recover_partitions(spark, qualified_name)
    return qualified_name


def register_months_table(
    spark: SparkSession,
    database: str,
    table: str,
    root: str,
    folders_by_month: Mapping[date, str],
) -> str:
    """Register an external table over one published folder per month, partitioned by `file_month` and hour.

    Works like `register_trips_table`. Partitions are added and dropped to match exactly the given months.
    """
    hours_by_month = {
        month: _list_hour_partitions(spark, folder)
        for month, folder in folders_by_month.items()
    }
    qualified_name = _quote_identifier(database, table)
    if not _is_table_registered(spark, database, qualified_name, root):
        non_empty_folders = [
            folder
            for month, folder in folders_by_month.items()
            if hours_by_month[month]
        ]
        trips = (
            read_processed_trips(spark, *non_empty_folders)
            if non_empty_folders
            else spark.read.schema(CLEAN_TRIP_SCHEMA).parquet()
        )
        _create_external_table(
            spark,
            qualified_name,
            trips.select("file_month", *TABLE_COLUMNS),
            "file_month, hour_of_day",
            root,
        )

    def format_partition_spec(partition: str) -> str:
        return (
            "PARTITION ("
            + re.sub("=([^/]+)", r"='\1'", partition).replace("/", ", ")
            + ")"
        )

    expected_partitions = {
        f"file_month={month}/{hour}": files.join(folders_by_month[month], hour)
        for month in hours_by_month
        for hour in hours_by_month[month]
    }
    existing_partitions = {
        partition
        for (partition,) in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if stale_partitions := existing_partitions - set(expected_partitions):
        spark.sql(
            f"ALTER TABLE {qualified_name} DROP {', '.join(map(format_partition_spec, stale_partitions))}"
        )
    if add_clauses := [
        f"{format_partition_spec(key)} {_location_clause(spark, expected_partitions[key])}"
        for key in expected_partitions
        if key not in existing_partitions
    ]:
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def _list_hour_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List a published folder's hour partitions. Raise if it has data but none, as the table would appear empty."""
    partitions = [
        name
        for name in files.list_names(spark, folder)
        if re.fullmatch("hour_of_day=[0-9]+", name)
    ]
    if (
        not partitions
        and not spark.read.option("recursiveFileLookup", True).parquet(folder).isEmpty()
    ):
        raise ValueError(f"{folder} holds data but no hour_of_day partition")
    return partitions


def _is_table_registered(
    spark: SparkSession, database: str, qualified_name: str, folder: str
) -> bool:
    create_database(spark, database)
    if not spark.catalog.tableExists(qualified_name):
        return False
    _require_location(spark, qualified_name, folder)
    return True


def _create_external_table(
    spark: SparkSession,
    qualified_name: str,
    df: DataFrame,
    partition_by: str,
    folder: str,
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({df.schema.toDDL()}) USING PARQUET "
        f"PARTITIONED BY ({partition_by}) {_location_clause(spark, folder)}"
    )


def _require_location(spark: SparkSession, table: str, folder: str) -> None:
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    location_row = metadata_df.where(F.col("col_name") == "Location").first()
    if location_row is None or files.qualify_path(
        spark, location_row.data_type
    ) != files.qualify_path(spark, folder):
        raise ValueError(f"{table} already exists and does not point to {folder}")


def query_trips_table(
    spark: SparkSession,
    database: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc query, resolving table names in `database` and binding `:name` parameter markers.

    DESCRIBE, SHOW and EXPLAIN are also supported. Any other statement is wrapped in parentheses, where Spark's
    grammar accepts only queries, so statements such as DROP or INSERT fail to parse. This guards against accidental
    changes but is not a substitute for access control.
    """
    statement = (
        sql
        if _METADATA_STATEMENT_PATTERN.match(sql)
        else f"(\n{sql.strip().removesuffix(';')}\n)"
    )
    with _DATABASE_SWITCH_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(_quote_identifier(database))
        try:
            return spark.sql(statement, args=dict(parameters or {}))
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
