"""Tests for registering the external trips table and querying it with SQL."""

from pathlib import Path

import pytest
from pyspark.errors import ParseException

from meterdeck.plans.dashboards import trips_between_hours
from meterdeck.queries import reports
from meterdeck.sources.catalog import (
    TABLE_COLUMNS,
    query_trips_table,
    register_trips_table,
)
from meterdeck.sources.trips import write_processed_trips
from tests.building import MORNING, LARGE_ID, make_clean_trips_df, trip
from tests.comparing import column, get_file_mtimes

DATABASE = "cab_warehouse"


def publish_hours(spark, folder, *hours):
    trips = [trip(MORNING.replace(hour=hour), pulocationid=LARGE_ID) for hour in hours]
    write_processed_trips(make_clean_trips_df(spark, trips), folder)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "rider's trips")


@pytest.fixture
def table(spark, folder):
    publish_hours(spark, folder, 3, 16, 19)
    yield register_trips_table(spark, DATABASE, "trips", folder)
    spark.sql(f"DROP DATABASE {DATABASE} CASCADE")


def test_table_exposes_all_partitions_and_only_declared_columns(spark, table):
    assert tuple(spark.table(table).columns) == TABLE_COLUMNS
    assert column(spark.table(table), "hour_of_day") == [3, 16, 19]
    assert column(spark.table(table), "pulocationid") == [LARGE_ID] * 3


def test_reregistering_and_dropping_table_do_not_modify_files(spark, table, folder):
    original_mtimes = get_file_mtimes(folder)
    assert register_trips_table(spark, DATABASE, "trips", folder) == table
    assert spark.table(table).count() == 3
    spark.sql(f"DROP TABLE {table}")
    assert get_file_mtimes(folder) == original_mtimes


def test_reregistering_refreshes_partitions_after_overwrite(spark, table, folder):
    assert spark.table(table).count() == 3
    publish_hours(spark, folder, 5, 16)
    register_trips_table(spark, DATABASE, "trips", folder)
    assert column(spark.table(table), "hour_of_day") == [5, 16]


def test_rejects_existing_table_name_with_different_location(spark, table, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        register_trips_table(spark, DATABASE, "trips", str(tmp_path / "other"))


def test_hour_range_query_prunes_partitions(spark, table, folder):
    for path in Path(folder, "hour_of_day=3").glob("*.parquet"):
        # Deliberately corrupt the file so the query fails if this partition is scanned.
        path.write_text("not Parquet")
    assert column(trips_between_hours(spark, table, 16, 19), "hour_of_day") == [16, 19]


def test_ad_hoc_sql_binds_parameters_and_restores_the_current_database(spark, table):
    sql = "WITH late AS (SELECT * FROM trips WHERE hour_of_day > :hour) -- evening\nSELECT count(*) FROM late;"
    assert query_trips_table(spark, DATABASE, sql, {"hour": 12}).collect() == [(2,)]
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "sql", ["DROP TABLE trips", "INSERT INTO trips SELECT * FROM trips"]
)
def test_ad_hoc_sql_rejects_ddl_and_dml(spark, table, sql):
    with pytest.raises(ParseException):
        query_trips_table(spark, DATABASE, sql)
    assert spark.table(table).count() == 3
    assert spark.catalog.currentDatabase() == "default"


def test_ad_hoc_sql_supports_describe_show_and_explain(spark, table):
    def run_sql(sql):
        return str(query_trips_table(spark, DATABASE, sql).collect())

    assert "speed_mph" in run_sql("-- columns\ndescribe trips;")
    assert "hour_of_day=16" in run_sql("SHOW PARTITIONS trips")
    assert "PartitionFilters" in run_sql(
        "EXPLAIN SELECT * FROM trips WHERE hour_of_day = 3"
    )
    run_sql("EXPLAIN DROP TABLE trips")
    assert spark.table(table).count() == 3


def test_queries_read_full_published_dataset_and_reuse_database(spark, small_dir):
    databases = []
    for _ in range(2):
        reports.ad_hoc_trip_sql(spark, small_dir)
        databases.append(spark.catalog.listDatabases())
    assert databases[0] == databases[1]
    partition_dir = (
        reports.ad_hoc_trip_sql(spark, small_dir, "TABLE trips")
        .inputFiles()[0]
        .rpartition("/")[0]
    )
    assert len(spark.read.parquet(partition_dir.rpartition("/")[0]).columns) == 23
