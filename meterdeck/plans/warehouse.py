"""SQL access to stored trips, whether written by a full load or by incremental monthly loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.plans import monthly
from meterdeck.sources import catalog, files


def register_table(
    spark: SparkSession, database: str, table: str, trip_folder: str
) -> str:
    """Create or update the external table over a published folder or monthly loads, and return its name.

    For monthly loads, pass their root, or select a subset with a glob such as `root/2024/*`. Months whose load has not
    completed are excluded.
    """
    paths = files.glob_paths(spark, trip_folder)
    roots = {
        path if monthly.has_monthly_loads(spark, path) else path.rsplit("/", 2)[0]
        for path in paths
    }
    root = roots.pop() if len(roots) == 1 else trip_folder
    if not monthly.has_monthly_loads(spark, files.join(root, "")):
        return catalog.register_trips_table(spark, database, table, trip_folder)
    loaded_folders = {
        month: monthly.month_folder(root, month)
        for month in monthly.get_loaded_months(spark, root)
    }
    selected_folders = {
        month: folder
        for month, folder in loaded_folders.items()
        if root in paths or folder in paths
    }
    return catalog.register_months_table(spark, database, table, root, selected_folders)


def answer_sql(
    spark: SparkSession,
    trip_folder: str,
    sql: str,
    database: str = "meterdeck",
    table: str = "trips",
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register or refresh the trips table, then run a query, DESCRIBE, SHOW or EXPLAIN against it."""
    register_table(spark, database, table, trip_folder)
    return catalog.query_trips_table(spark, database, sql, parameters)


def inspect_months(
    spark: SparkSession, root: str, database: str = "meterdeck", table: str = "trips"
) -> DataFrame:
    """Describe the table over the loaded months: one row per column, and one per partition with its trip count."""
    table_name = register_table(spark, database, table, root)

    def run_sql(sql: str) -> DataFrame:
        return catalog.query_trips_table(spark, database, sql)

    # DESCRIBE TABLE lists the partition columns a second time, under a header row.
    columns = (
        run_sql(f"DESCRIBE TABLE {table_name}")
        .where(F.col("col_name").rlike("^[^#]"))
        .groupBy(F.lower("col_name").alias("column_name"), "data_type")
        .agg((F.count("*") > 1).alias("is_partition"))
        .select(F.lit("column").alias("kind"), "*")
    )
    spec = F.str_to_map("partition", F.lit("/"), F.lit("="))
    key_types = {"file_month": "date", "hour_of_day": "int"}
    partitions = (
        run_sql(f"SHOW PARTITIONS {table_name}")
        .select(
            F.lit("partition").alias("kind"),
            *[spec[key].cast(dtype).alias(key) for key, dtype in key_types.items()],
        )
        .join(
            run_sql(
                f"SELECT file_month, hour_of_day, count(*) AS trip_count FROM {table_name} GROUP BY ALL"
            ),
            list(key_types),
        )
    )
    return columns.unionByName(partitions, allowMissingColumns=True)
