"""Tests for streaming jobs across micro-batches, including interruptions, restarts and out-of-order data."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterdeck.models import fare
from meterdeck.models.linear import LinearFormula
from meterdeck.operators import skew
from meterdeck.plans.upserts import read_table
from meterdeck.queries import duckdb_sql, streams
from meterdeck.session import clone_session
from meterdeck.sources.journal import Journal
from meterdeck.sources.trips import read_processed_trips
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming import (
    closing_hours,
    ingest,
    live_reports,
    model_monitor,
    spells,
)
from meterdeck.streaming.feed import FileStreamSource
from tests.building import (
    JANUARY,
    MARCH,
    MORNING,
    NAN,
    ZONES,
    generate_edge_case_tables,
    make_clean_trips_df,
    make_df,
    generate_metered_trips,
    make_resent_trip,
    trip,
    write_file,
)
from tests.comparing import assert_same_rows, column
from tests.measuring import recorded_events, recorded_tasks, rows_scanned
from tests.stopping import stopped_after


def with_zones(job):
    return lambda spark, feed, folder: job(
        spark, feed, folder, make_df(spark, ZONES, "zones")
    )


# Maps each query, whose SQL defines the expected result, to (streaming job, input dataset, output reader).
TABLE_STREAM_JOBS = {
    streams.stream_distinct_trips: (ingest.append_distinct_trips, "trips", read_table),
    streams.stream_upsert_resent_trips: (
        ingest.upsert_resent_trips,
        "resent_trips",
        read_table,
    ),
    streams.stream_trips_by_hour: (
        live_reports.update_trips_by_hour,
        "trips",
        read_table,
    ),
    streams.stream_top_pickup_zones: (
        with_zones(live_reports.update_top_pickup_zones),
        "trips",
        read_table,
    ),
    streams.stream_borough_windows: (
        with_zones(live_reports.update_borough_windows),
        "trips",
        read_table,
    ),
    streams.stream_quality_monitor: (
        live_reports.update_quality_counts,
        "trips",
        live_reports.read_quality_report,
    ),
    streams.stream_zone_busy_spells: (
        spells.update_busy_spells,
        "trips",
        spells.read_busy_spells,
    ),
}


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(
        str(tmp_path / "arrivals"), str(tmp_path / "progress"), max_files_per_batch=1
    )


def write_source_file(feed, rows, dataset="trips"):
    file_index = len(list(Path(feed.path).glob("*.parquet")))
    write_file(Path(feed.path, f"{file_index}.parquet"), rows, dataset)


def delete_batch_commit(feed, batch_id):
    """Delete a batch's commit files to simulate a crash between writing its output and committing it."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(feed.checkpoint, "commits", filename).unlink()


def test_append_clean_trips_writes_all_hour_partitions_without_sorting(
    spark, feed, folder
):
    write_source_file(feed, [trip(MORNING + timedelta(hours=i)) for i in range(72)])
    with recorded_tasks(spark) as tasks:
        ingest.append_clean_trips(spark, feed, folder)
    assert [task for task in tasks if task.rows_read] == [(72, 0)]
    assert column(read_processed_trips(spark, folder), "hour_of_day") == sorted(
        [*range(24)] * 3
    )
    assert len(list(Path(folder).glob("hour_of_day=*/*.parquet"))) == 24


def test_append_clean_trips_flushes_bounded_row_groups(
    spark, feed, folder, monkeypatch
):
    monkeypatch.setattr(ingest, "ROW_GROUP_BYTES", 8192)
    write_source_file(feed, [trip(vendorid=i) for i in range(3000)])
    ingest.append_clean_trips(spark, feed, folder)
    (metadata,) = map(pq.read_metadata, Path(folder).glob("hour_of_day=*/*.parquet"))
    assert metadata.num_rows == 3000 and metadata.num_row_groups > 1


def test_deduplicates_large_single_day_batches_with_bounded_task_size(
    spark, feed, folder, configure, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr(ingest, "MAX_SCAN_BYTES", 1024 * 1024)
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cloned_session = clone_session(spark, {"spark.sql.files.minPartitionNum": "1"})
    single_batch_source = FileStreamSource(feed.path, feed.checkpoint)

    # In the second batch, each task also reads the duplicates of its rows that are already in the table.
    for first_id, max_task_rows in [(0, 600), (3000, 800)]:
        for start in range(first_id, first_id + 4000, 500):
            write_source_file(
                feed, [trip(vendorid=i) for i in range(start, start + 500)]
            )
        with recorded_tasks(spark) as tasks:
            ingest.append_distinct_trips(cloned_session, single_batch_source, folder)
        assert max(task.rows_read for task in tasks) <= max_task_rows
    assert column(read_table(spark, folder), "vendorid") == list(range(7000))
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "2"


def test_batch_is_counted_only_once_before_deduplication(spark, feed, folder):
    def ingest_and_count_scanned_rows(vendor_ids):
        write_source_file(feed, [trip(vendorid=vendor_id) for vendor_id in vendor_ids])
        with recorded_events(spark) as events:
            ingest.append_distinct_trips(spark, feed, folder)
        return rows_scanned(events)

    assert ingest_and_count_scanned_rows(range(10)) == 2 * 10
    # A later batch is scanned again to build the filter that selects candidate duplicates from the ten existing rows.
    assert ingest_and_count_scanned_rows(range(5, 105)) == 3 * 100 + 10
    assert column(read_table(spark, folder), "vendorid") == list(range(105))


def test_deduplicates_rows_with_nulls_and_edge_case_values_across_empty_batches(
    spark, feed, folder
):
    rows = [
        trip(),
        trip(store_and_fwd_flag=None),
        trip(store_and_fwd_flag=""),
        trip(fare_amount=NAN),
        trip(tpep_pickup_datetime=None),
        trip(datetime(1900, 1, 1)),
        dict.fromkeys(trip()) | {"file_month": JANUARY},
    ]
    late_trip = trip(vendorid=2, tpep_pickup_datetime=None)
    for batch in (
        [],
        rows * 2,
        [],
        [row | {"file_month": MARCH} for row in rows] + [late_trip] * 2,
    ):
        write_source_file(feed, batch)
        ingest.append_distinct_trips(spark, feed, folder)
    assert_same_rows(
        read_table(spark, folder), make_df(spark, [*rows, late_trip]).drop("file_month")
    )


@pytest.mark.parametrize(
    "job", [ingest.append_clean_trips, ingest.append_distinct_trips]
)
def test_rejects_new_checkpoint_for_existing_output(spark, tmp_path, feed, folder, job):
    write_source_file(feed, [trip()])
    job(spark, feed, folder)
    with pytest.raises(ValueError, match="another checkpoint"):
        job(spark, FileStreamSource(feed.path, str(tmp_path / "new progress")), folder)


def test_ingests_new_file_with_old_modification_time(spark, feed, folder):
    write_source_file(feed, [trip()])
    ingest.append_clean_trips(spark, feed, folder)
    write_source_file(feed, [trip()])
    os.utime(Path(feed.path, "1.parquet"), (0, 86400))
    ingest.append_clean_trips(spark, feed, folder)
    assert read_processed_trips(spark, folder).count() == 2


def test_scoring_uses_original_model_after_restart(spark, tmp_path, feed, folder):
    requests = generate_edge_case_tables()["fare_requests"]
    model_path = str(tmp_path / "model")
    original_model, retrained_model = (
        fare.fit_fare_model(
            make_clean_trips_df(spark, generate_metered_trips(50, seed))
        )
        for seed in (1, 2)
    )
    for model, rows in [
        (original_model, requests[:100]),
        (retrained_model, requests[100:]),
    ]:
        fare.save_fare_model(model, model_path)
        write_source_file(feed, rows, "fare_requests")
        ingest.append_scored_requests(spark, feed, folder, model_path)
    expected_df = fare.score_requests(
        original_model, make_df(spark, requests, "fare_requests")
    )
    assert_same_rows(spark.read.parquet(folder), expected_df)


def test_late_trip_merges_session_windows_across_month_boundary(spark, feed, folder):
    midnight = datetime(2024, 2, 1)
    gap = timedelta(minutes=10)
    next_session_start = midnight + 2 * gap + timedelta(microseconds=1)
    write_source_file(
        feed, [trip(midnight - gap), trip(midnight + gap), trip(next_session_start)]
    )
    spells.update_busy_spells(spark, feed, folder)
    assert spells.read_busy_spells(spark, folder).count() == 3

    write_source_file(feed, [trip(midnight)])
    spells.update_busy_spells(spark, feed, folder)
    assert sorted(spells.read_busy_spells(spark, folder).collect()) == [
        (1, midnight - gap, midnight + gap, 3, 36.0),
        (1, next_session_start, next_session_start, 1, 12.0),
    ]


def test_closed_hours_are_immutable_and_all_trips_are_counted(spark, feed, folder):
    hour_8, hour_11, hour_15 = (MORNING.replace(hour=hour) for hour in (8, 11, 15))
    future_time = datetime(2024, 9, 1)

    def run_and_read_ledger():
        closing_hours.close_hours(
            spark, feed, folder, lateness=timedelta(hours=2), min_trips=2
        )
        return sorted(
            closing_hours.read_hour_ledger(spark, folder).drop("pulocationid").collect()
        )

    write_source_file(
        feed,
        [
            trip(hour_8),
            trip(hour_11),
            trip(hour_11),
            trip(future_time, file_month=JANUARY),
        ],
    )
    assert run_and_read_ledger() == [
        (hour_8, "closed", 1),
        (hour_11, "open", 2),
        (future_time, "future", 1),
    ]

    write_source_file(feed, [trip(hour_8), trip(hour_11), trip(hour_15), trip(hour_15)])
    with stopped_after(Journal, "append", call=2):
        run_and_read_ledger()
    assert run_and_read_ledger() == [
        (hour_8, "closed", 1),
        (hour_8, "late", 1),
        (hour_11, "closed", 3),
        (hour_15, "open", 2),
        (future_time, "future", 1),
    ]


def test_clock_skew_in_small_batches_does_not_close_hours_early(spark, feed, folder):
    def make_hourly_trips(hour_offset, count):
        return [
            trip(MORNING + timedelta(hours=hour_offset + i // 5)) for i in range(count)
        ]

    clock_skewed_trip = trip(datetime(2024, 1, 31))
    for rows in (
        make_hourly_trips(0, 50) + [clock_skewed_trip],
        [clock_skewed_trip],
        make_hourly_trips(10, 400),
    ):
        write_source_file(feed, rows)
        closing_hours.close_hours(spark, feed, folder)
    ledger_df = closing_hours.read_hour_ledger(spark, folder)
    # The latest 23 of the 452 trips start at hour 85, so the 37 hours before the watermark (85 - 48) are closed.
    assert dict(ledger_df.groupBy("status").sum("pickup_count").collect()) == {
        "closed": 185,
        "open": 267,
    }


@pytest.mark.parametrize(
    "job, name",
    [
        (ingest.append_distinct_trips, "trips"),
        (ingest.upsert_resent_trips, "resent_trips"),
    ],
)
def test_single_day_batch_reads_and_rewrites_only_its_partition(
    spark, feed, folder, job, name
):
    write_source_file(
        feed,
        [make_resent_trip(1), make_resent_trip(2, pickup=MORNING + timedelta(days=1))],
        name,
    )
    job(spark, feed, folder)
    other_day_folders = VersionedTable(spark, folder).folders(["2024-01-11"])
    for path in Path(folder).rglob("_day=2024-01-11/*.parquet"):
        # Deliberately corrupt the file so the batch fails if it reads this partition.
        path.write_text("not Parquet")
    write_source_file(
        feed, [make_resent_trip(1), make_resent_trip(3, vendorid=2)], name
    )
    job(spark, feed, folder)
    assert (
        VersionedTable(spark, folder).folders(["2024-01-11"]) == other_day_folders != []
    )
    assert column(VersionedTable(spark, folder).read(["2024-01-10"]), "vendorid") == [
        1,
        2,
    ]


def test_requests_and_charges_join_once_regardless_of_arrival_order(
    spark, tmp_path, feed, folder
):
    model_path = str(tmp_path / "model")
    charges_source = FileStreamSource(str(tmp_path / "charges"), feed.checkpoint)
    fare.save_fare_model(
        fare.model_from_formula(LinearFormula(10, dict.fromkeys(fare.FEATURES, 0.0))),
        model_path,
    )
    base_request = trip(pickup_at=MORNING, trip_duration_mins=10.0)

    def run_batch(requests, fares):
        write_source_file(
            feed, [base_request | request for request in requests], "fare_requests"
        )
        write_source_file(
            charges_source,
            [{"request_id": key, "charged_fare": amount} for key, amount in fares],
            "charged_fares",
        )
        model_monitor.monitor_fare_model(
            spark, feed, charges_source.path, folder, model_path
        )

    run_batch(
        [{"request_id": 1}, {"request_id": 3, "trip_distance": None}],
        [(2, 6), (3, 9), (3, 9), (4, 0), (9, 1)],
    )
    delete_batch_commit(feed, 0)
    run_batch([{"request_id": key} for key in (2, 4, 5)], [(1, 13), (2, 6), (3, 9)])
    (report,) = model_monitor.read_model_errors(spark, folder).collect()
    assert report == (
        MORNING.date(),
        5,
        4,
        4,
        2,
        9.5,
        10,
        3.5,
        pytest.approx(12.5**0.5),
    )
