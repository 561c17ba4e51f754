"""Tests for jobs that write trips partitioned by hour when a skewed hour exceeds the per-task row limit."""

from datetime import timedelta

import pytest

from meterdeck import session
from meterdeck.operators import skew
from meterdeck.plans.monthly import load_months
from meterdeck.queries import all_queries
from tests.building import MORNING, ZONES, trip, write_file
from tests.comparing import assert_same_rows
from tests.measuring import recorded_tasks

PUBLISHING_QUERIES = [
    "ad_hoc_trip_sql",
    "export_dashboard_reports",
    "publish_clean_trips",
    "query_trip_table_by_hours",
    "register_trip_table",
    "train_model_on_chosen_columns",
    "verify_output",
    "zone_analysis_report",
]


@pytest.fixture(scope="module")
def rush_hour_dir(tmp_path_factory):
    """Create a dataset with eight files of 400 trips each, all in the same pickup hour."""
    folder = tmp_path_factory.mktemp("rush")
    rows = [
        trip(
            MORNING.replace(hour=17) + timedelta(seconds=index),
            seconds=600 + 60 * (index % 11),
            trip_distance=1.0 + index % 7,
            tolls_amount=float(index % 3),
            airport_fee=float(index % 2),
            total_amount=10.0 + 2 * (index % 7) + index % 3,
        )
        for index in range(3200)
    ]
    for part in range(8):
        write_file(folder / "trips.parquet" / f"{part}.parquet", rows[part::8])
    write_file(folder / "zones.parquet", ZONES, "zones")
    return str(folder)


@pytest.mark.parametrize("name", PUBLISHING_QUERIES)
def test_skewed_hour_is_split_across_tasks(
    spark, rush_hour_dir, configure, monkeypatch, name
):
    query = all_queries()[name]
    configure("spark.sql.files.maxPartitionBytes", "1m")
    baseline = query(spark, rush_hour_dir).toArrow()

    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 400)
    with recorded_tasks(spark) as tasks:
        result = query(spark, rush_hour_dir)
    assert max(task.rows_read for task in tasks) <= 500
    assert baseline.num_rows > 0
    assert_same_rows(result, baseline)


@pytest.fixture
def assert_bounded_memory(spark, monkeypatch):
    """Return a function that asserts a job publishes the skewed hour with bounded rows and memory per task.

    The job runs in a session that would otherwise pack all eight files into one scan task.
    """
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(session, "MAX_SCAN_BYTES", 1024 * 1024)
    single_partition_session = session.clone_session(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    )

    def check(job, *args):
        original_conf = single_partition_session.conf.getAll
        with recorded_tasks(spark, min_rows_written=100) as tasks:
            job(single_partition_session, *args)
        # Each trip is read twice: from its raw file, then from the shuffle.
        assert sum(task.rows_read for task in tasks) == 2 * 3200
        assert [task for task in tasks if task.rows_read > 500 or task.peak_bytes] == []
        assert single_partition_session.conf.getAll == original_conf

    return check


@pytest.mark.parametrize(
    "name",
    [
        "ad_hoc_trip_sql",
        "export_dashboard_reports",
        "publish_clean_trips",
        "query_trip_table_by_hours",
        "register_trip_table",
        "train_model_on_chosen_columns",
        "verify_output",
        "zone_analysis_report",
    ],
)
def test_query_reads_small_partitions_and_writes_without_sorting(
    assert_bounded_memory, rush_hour_dir, name
):
    assert_bounded_memory(all_queries()[name], rush_hour_dir)


def test_monthly_load_reads_small_partitions_and_writes_without_sorting(
    assert_bounded_memory, rush_hour_dir, folder
):
    assert_bounded_memory(load_months, f"{rush_hour_dir}/trips.parquet", folder)
