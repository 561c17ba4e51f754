"""Predefined queries over a data directory, each a function of `(spark, data_dir)` that returns a DataFrame.

The directory contains the Parquet datasets `trips`, `zones`, `resent_trips`, `fare_requests`, `charged_fares` and
`zone_lookup_lines`, each as `<name>.parquet`. A query that runs a write job points it at a new scratch folder
under `spark.checkpoint.dir` and returns the job's output.

Queries that can be expressed in SQL have an equivalent DuckDB statement in `<query name>.sql` next to their module.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "quality",
    "reports",
    "demand",
    "routes",
    "modelling",
    "streams",
    "approximate",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run one of the predefined queries against a data directory."""
    return all_queries()[query](spark, data_dir)


def duckdb_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over views named after the datasets, or None if there is none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    definitions_file = resources.files(__name__) / "shared_definitions.sql"
    return f"{definitions_file.read_text()}SELECT * FROM (\n{sql_file.read_text()})"
