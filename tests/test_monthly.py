"""Tests for incremental monthly ingestion."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterdeck.plans import monthly, publish, upserts, warehouse
from meterdeck.queries import loading
from meterdeck.schema import CHECKED_COLUMNS
from meterdeck.sources.trips import read_processed_trips, read_raw_trips
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    make_df,
    trip,
    write_data_dir,
    write_file,
    write_text,
)
from tests.comparing import assert_matches_sql, column, get_file_mtimes
from tests.measuring import recorded_events, rows_scanned
from tests.stopping import stopped_after

JANUARY_TRIPS = [trip(fare_amount=10), trip(datetime(2024, 1, 20, 9), fare_amount=20)]
FEBRUARY_TRIPS = [
    trip(datetime(2024, 2, 3, 8), fare_amount=30),
    trip(fare_amount=50, file_month=FEBRUARY),
]


@pytest.fixture
def raw_path(tmp_path):
    write_file(tmp_path / "raw" / "january.parquet", JANUARY_TRIPS)
    write_file(tmp_path / "raw" / "february.parquet", FEBRUARY_TRIPS)
    return str(tmp_path / "raw")


def loaded_fares(spark, root):
    return column(monthly.read_loaded_months(spark, root), "fare_amount")


def test_only_new_months_are_loaded(spark, raw_path, folder):
    assert monthly.load_months(spark, raw_path, folder, [FEBRUARY]) == [FEBRUARY]
    assert monthly.load_months(spark, raw_path, folder) == [JANUARY]
    assert monthly.load_months(spark, raw_path, folder) == []
    assert loaded_fares(spark, folder) == [10, 20, 30, 50]
    assert column(
        spark.read.parquet(f"{folder}/2024/02/hour_of_day=8"), "fare_amount"
    ) == [30, 50]


def test_reload_overwrites_only_the_target_month(spark, raw_path, folder):
    monthly.load_months(spark, raw_path, folder)
    february_mtimes = get_file_mtimes(Path(folder, "2024", "02"))
    write_file(Path(raw_path, "january.parquet"), [trip(fare_amount=11)])
    monthly.load_months(spark, raw_path, folder, [JANUARY])
    assert loaded_fares(spark, folder) == [11, 30, 50]
    assert get_file_mtimes(Path(folder, "2024", "02")) == february_mtimes


def test_interrupted_load_hides_and_retries_only_the_uncommitted_month(
    spark, raw_path, folder
):
    with stopped_after(publish, "write_processed_trips", call=2):
        monthly.load_months(spark, raw_path, folder)
    assert loaded_fares(spark, folder) == [10, 20]
    assert monthly.load_months(spark, raw_path, folder) == [FEBRUARY]
    assert loaded_fares(spark, folder) == [10, 20, 30, 50]


def test_month_without_a_clean_trip_counts_as_loaded(spark, raw_path, folder):
    write_file(Path(raw_path, "march.parquet"), [trip(fare_amount=0, file_month=MARCH)])
    monthly.load_months(spark, raw_path, folder)
    assert monthly.get_loaded_months(spark, folder) == {
        JANUARY: 2,
        FEBRUARY: 2,
        MARCH: 0,
    }


def test_load_reuses_one_column_pruned_count_for_write_and_validation(
    spark, tmp_path, folder, configure
):
    configure("spark.sql.parquet.columnarReaderBatchSize", "10")
    raw_path = write_file(tmp_path / "raw.parquet", JANUARY_TRIPS * 500)
    with recorded_events(spark) as events:
        monthly.load_months(spark, raw_path, folder)
    # Expect four scans: month discovery, count, write and read-back. The preview adds a few rows.
    assert rows_scanned(events) // 1000 == 4
    plans = [event.get("physicalPlanDescription", "") for event in events]
    count_plan = next(plan for plan in plans if "clean_rows" in plan)
    read_schema = re.search("ReadSchema: struct<(.*)>", count_plan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {*CHECKED_COLUMNS, "file_month"}
    assert "GreaterThanOrEqual(file_month" in count_plan


EDGE_CASE_ROWS = [
    trip(vendorid=None, store_and_fwd_flag=None, tip_amount=NAN),
    trip(tpep_pickup_datetime=None),
    trip(datetime(2024, 1, 20, 9), seconds=0),
    trip(datetime(2009, 1, 1, 23), store_and_fwd_flag="", file_month=FEBRUARY),
    dict.fromkeys(trip()) | {"file_month": MARCH},
]


@pytest.mark.parametrize(
    "rows, funnel",
    [
        (EDGE_CASE_ROWS * 2, (10, 6, 4)),
        (EDGE_CASE_ROWS[1:3], (2, 1, 0)),
        ([], (0, 0, 0)),
    ],
)
def test_counts_and_load_handle_nulls_duplicates_and_hours_without_clean_trips(
    spark, tmp_path, folder, rows, funnel
):
    data_dir = write_data_dir(tmp_path / "data", trips=rows)
    result = publish.publish_clean_trips(spark, f"{data_dir}/trips.parquet", folder)
    assert (result.raw_rows, result.after_field_rules, result.clean_rows) == funnel
    assert_matches_sql(spark, loading.load_months_incrementally, data_dir)


def test_missing_month_column_is_inferred_from_path(spark, tmp_path, folder):
    for month_dir, rows in {
        "2024/01": JANUARY_TRIPS,
        "2024/02": FEBRUARY_TRIPS,
    }.items():
        make_df(spark, rows).drop("file_month").write.parquet(
            str(tmp_path / "raw" / month_dir)
        )
    assert monthly.load_months(spark, f"{tmp_path}/raw/*/*", folder) == [
        JANUARY,
        FEBRUARY,
    ]
    assert column(spark.read.parquet(f"{folder}/2024/02"), "fare_amount") == [30, 50]

    # Deliberately corrupt file: reloading January must not open it.
    write_text(tmp_path / "raw" / "2024" / "02" / "rest.parquet", "not Parquet")
    assert monthly.load_months(spark, f"{tmp_path}/raw/*/*", folder, [JANUARY]) == [
        JANUARY
    ]


def test_files_with_unknown_month_are_rejected(spark, tmp_path, folder):
    make_df(spark, JANUARY_TRIPS).drop("file_month").write.parquet(
        str(tmp_path / "raw")
    )
    with pytest.raises(ValueError, match="yyyy/mm"):
        monthly.load_months(spark, str(tmp_path / "raw"), folder)


def test_summary_refresh_is_incremental_and_idempotent(spark, raw_path, folder):
    assert monthly.refresh_hourly_summary(
        spark, f"{raw_path}/january.parquet", folder
    ) == [JANUARY]
    assert monthly.refresh_hourly_summary(
        spark, f"{raw_path}/february.parquet", folder
    ) == [FEBRUARY]
    assert monthly.refresh_hourly_summary(spark, raw_path, folder) == []
    monthly.refresh_hourly_summary(spark, raw_path, folder, [FEBRUARY])
    history = monthly.hourly_report_history(spark, folder)
    assert sorted(
        history.select("as_of_month", "hour_of_day", "trip_count", "avg_fare").collect()
    ) == [
        (JANUARY, 8, 1, 10.0),
        (JANUARY, 9, 1, 20.0),
        (FEBRUARY, 8, 3, 30.0),
        (FEBRUARY, 9, 1, 20.0),
    ]


@pytest.fixture
def drifted_path(spark, tmp_path):
    """Write raw files with schema drift: February has an extra column, a bigint passenger_count and no file_month."""
    make_df(spark, JANUARY_TRIPS).coalesce(1).write.parquet(
        str(tmp_path / "raw files" / "2024" / "01")
    )
    drifted_columns = {
        "passenger_count": F.col("passenger_count").cast("bigint"),
        "toll_gate": F.lit("east"),
    }
    february_df = (
        make_df(spark, FEBRUARY_TRIPS).withColumns(drifted_columns).drop("file_month")
    )
    february_df.coalesce(1).write.parquet(str(tmp_path / "raw files" / "2024" / "02"))
    return f"{tmp_path}/raw files/*/*"


@pytest.mark.parametrize(
    "job, read",
    [
        (publish.publish_clean_trips, read_processed_trips),
        (monthly.load_months, monthly.read_loaded_months),
        (upserts.store_raw_trips, upserts.read_table),
    ],
)
def test_ingestion_handles_schema_drift_between_months(
    spark, drifted_path, folder, job, read
):
    job(spark, drifted_path, folder)
    stored = read(spark, folder).select("fare_amount", "passenger_count", "toll_gate")
    assert sorted(stored.collect()) == [
        (10, 1, None),
        (20, 1, None),
        (30, 1, "east"),
        (50, 1, "east"),
    ]


def test_month_with_schema_drift_loads_independently(spark, drifted_path, folder):
    monthly.load_months(spark, drifted_path, folder, [FEBRUARY])
    assert loaded_fares(spark, folder) == [30, 50]
    with pytest.raises(ValueError, match="no delivery for 2024-03"):
        monthly.load_months(spark, drifted_path, folder, [MARCH])


def test_read_fails_on_lossy_bigint_to_double_cast(spark, raw_path):
    make_df(spark, JANUARY_TRIPS).withColumn(
        "passenger_count", F.lit(2**53 + 1)
    ).write.parquet(raw_path, mode="append")
    with pytest.raises(Exception, match="passenger_count holds a value"):
        read_raw_trips(spark, raw_path).collect()


@pytest.mark.parametrize(
    "job",
    [monthly.load_months, monthly.refresh_hourly_summary, upserts.store_raw_trips],
)
def test_new_month_is_discovered_without_opening_ingested_files(
    spark, raw_path, folder, job
):
    job(spark, raw_path, folder)
    # Deliberately corrupt file: ingesting March must not open it.
    write_text(Path(raw_path, "february.parquet"), "not Parquet")
    write_file(Path(raw_path, "march.parquet"), [trip(file_month=MARCH)])
    assert list(map(str, job(spark, raw_path, folder))) == ["2024-03-01"]


def test_sql_reads_exactly_the_committed_months_and_prunes_partitions(
    spark, raw_path, folder
):
    def query_fares(condition="true", path=folder):
        sql = f"SELECT fare_amount FROM trips WHERE {condition}"
        return column(
            warehouse.answer_sql(spark, path, sql, "monthly_store"), "fare_amount"
        )

    with stopped_after(publish, "write_processed_trips", call=2):
        monthly.load_months(spark, raw_path, folder)
    assert query_fares() == [10, 20]
    monthly.load_months(spark, raw_path, folder)
    assert (
        query_fares()
        == query_fares(path=f"{folder}/2024/*")
        == loaded_fares(spark, folder)
    )

    for path in Path(folder, "2024", "01", "hour_of_day=9").glob("*.parquet"):
        # Deliberately corrupt file: the query fails unless this partition is pruned.
        path.write_text("not Parquet")
    assert (
        query_fares("hour_of_day = 8"),
        query_fares("file_month = DATE '2024-02-01'"),
    ) == ([10, 30, 50], [30, 50])

    with stopped_after(publish, "write_processed_trips"):
        monthly.load_months(spark, raw_path, folder, [JANUARY])
    assert query_fares() == [30, 50]
    with pytest.raises(ValueError, match="no hour_of_day partition"):
        warehouse.register_table(spark, "monthly_store", "misplaced", f"{folder}/2024")
    spark.sql("DROP DATABASE monthly_store CASCADE")
