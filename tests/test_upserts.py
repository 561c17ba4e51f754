"""Tests for upserting resent trips and zone lookup releases into existing tables."""

import re
from datetime import date, datetime

import pytest

from meterdeck import session
from meterdeck.operators import joins
from meterdeck.operators.resends import RECORD_ORDER
from meterdeck.operators.zone_releases import build_lookup_history, parse_lookup_lines
from meterdeck.plans import upserts
from meterdeck.queries import loading
from meterdeck.schema import ZONE_NAME_COLUMNS
from meterdeck.sources.journal import Journal
from tests.building import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    ZONES,
    make_df,
    make_lookup_lines,
    make_resent_trip,
    trip,
    write_data_dir,
    write_file,
)
from tests.comparing import assert_matches_sql, assert_same_rows, column
from tests.measuring import recorded_events, recorded_tasks
from tests.stopping import stopped_before

STORED_TRIPS = [
    trip(vendorid=None),
    trip(vendorid=None, fare_amount=-12, file_month=FEBRUARY),
    trip(vendorid=2, fare_amount=1),
    trip(datetime(2024, 3, 5), fare_amount=2),
]
RESENT_TRIPS = [
    make_resent_trip(9, datetime(2024, 4, 1), vendorid=None, fare_amount=19),
    make_resent_trip(5, datetime(2024, 4, 2), vendorid=None, fare_amount=15),
    make_resent_trip(5, datetime(2024, 4, 2), vendorid=None, fare_amount=15),
    make_resent_trip(4, datetime(2024, 4, 2), vendorid=None, fare_amount=14),
    make_resent_trip(7, vendorid=3, fare_amount=17),
]
EXPECTED_MERGED_ROWS = [
    (1, JANUARY, "kept"),
    (2, MARCH, "kept"),
    (15, JANUARY, "replaced"),
    (17, JANUARY, "inserted"),
]


@pytest.fixture
def merge(spark, tmp_path, folder):
    upserts.store_raw_trips(
        spark, write_file(tmp_path / "raw.parquet", STORED_TRIPS), folder
    )

    def run_merge(records=RESENT_TRIPS):
        resent_path = write_file(tmp_path / "resent.parquet", records, "resent_trips")
        merged_df = upserts.merge_resent_trips(spark, resent_path, folder)
        return sorted(
            merged_df.select("fare_amount", "file_month", "outcome").collect()
        )

    return run_merge


def test_latest_record_replaces_all_matching_rows_and_preserves_other_partitions(
    spark, merge, folder
):
    march_folders = upserts.raw_trip_store(spark, folder).folders(["2024-03-01"])
    assert merge() == EXPECTED_MERGED_ROWS
    assert (
        upserts.raw_trip_store(spark, folder).folders(["2024-03-01"]) == march_folders
    )


def test_repeated_merge_rewrites_no_partitions(spark, merge, folder):
    merge()
    folders_before = upserts.raw_trip_store(spark, folder).folders()
    assert merge() == EXPECTED_MERGED_ROWS
    assert sorted(upserts.raw_trip_store(spark, folder).folders()) == sorted(
        folders_before
    )


def test_out_of_order_merge_does_not_overwrite_newer_record(merge):
    merge(RESENT_TRIPS[3:])
    merge(RESENT_TRIPS[1:3])
    assert merge(RESENT_TRIPS[:1]) == EXPECTED_MERGED_ROWS


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, merge, folder
):
    with stopped_before(Journal, "append"):
        merge()
    assert_same_rows(
        upserts.read_table(spark, folder).drop("outcome", *RECORD_ORDER),
        make_df(spark, STORED_TRIPS),
    )
    assert merge() == EXPECTED_MERGED_ROWS


def test_new_month_is_appended_after_merge_and_can_be_upserted(
    spark, merge, tmp_path, folder
):
    merge()
    raw_path = write_file(
        tmp_path / "raw.parquet", STORED_TRIPS + [trip(vendorid=None, file_month=APRIL)]
    )
    assert upserts.store_raw_trips(spark, raw_path, folder) == ["2024-04-01"]
    assert upserts.store_raw_trips(spark, raw_path, folder) == []
    assert column(upserts.read_table(spark, folder), "fare_amount") == [
        1,
        2,
        12,
        15,
        17,
    ]
    assert merge() == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_load_and_merge_write_month_partitions_in_small_tasks_without_sorting(
    spark, tmp_path, folder, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(session, "MAX_SCAN_BYTES", 1024 * 1024)
    cloned_session = session.clone_session(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    )
    rows = [
        trip(vendorid=i, file_month=(JANUARY, FEBRUARY, MARCH)[i % 3])
        for i in range(1200)
    ]
    for file_index in range(4):
        write_file(tmp_path / "raw" / f"{file_index}.parquet", rows[file_index::4])
    resent_path = write_file(
        tmp_path / "resent.parquet",
        [make_resent_trip(n, vendorid=n) for n in range(3)],
        "resent_trips",
    )

    with recorded_events(spark) as events, recorded_tasks(
        spark, min_rows_written=50
    ) as tasks:
        upserts.store_raw_trips(cloned_session, str(tmp_path / "raw"), folder)
        merged_df = upserts.merge_resent_trips(cloned_session, resent_path, folder)
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert "WriteFiles" in plans and not re.findall(r"\b_month#\d+ ASC", plans)
    assert max(task.rows_read for task in tasks) <= 300
    assert column(merged_df, "vendorid") == list(range(1200))
    assert merged_df.sparkSession is cloned_session


@pytest.mark.parametrize(
    "records",
    [
        RESENT_TRIPS
        + [make_resent_trip(8, tpep_pickup_datetime=None, fare_amount=None)],
        [],
    ],
)
def test_merge_handles_nulls_and_duplicates_when_partitions_exceed_max_open_files(
    spark, tmp_path, records
):
    months = [
        date(2020 + i // 12, 1 + i % 12, 1) for i in range(session.MAX_OPEN_FILES + 3)
    ]
    edge_cases = [
        *STORED_TRIPS,
        trip(tpep_pickup_datetime=None),
        trip(store_and_fwd_flag=""),
        dict.fromkeys(trip()),
    ]
    rows = [row | {"file_month": month} for row in edge_cases * 2 for month in months]
    assert_matches_sql(
        spark,
        loading.merge_resent_trips,
        write_data_dir(tmp_path, trips=rows, resent_trips=records),
    )


# Synthetic CSV lines, many deliberately invalid, mapped to their expected fields. None marks a malformed line.
LOOKUP_LINE_CASES = {
    '1,"North","Mill, ""Old""","Core"': (1, "North", 'Mill, "Old"', "Core"),
    '"007", North ,N/A,""': (7, " North ", "N/A", None),
    '2,"back\\",,Core': (2, "back\\", None, "Core"),
    f'{"9" * 18},a,"{"long " * 20_000}",c': (10**18 - 1, "a", "long " * 20_000, "c"),
    f"{'9' * 19},a,b,c": None,
    "-1,a,b,c": None,
    "\N{ARABIC-INDIC DIGIT THREE},a,b,c": None,
    ",a,b,c": None,
    "3,a,b": None,
    "3,a,b,c,": None,
    '3,a,b,"cut': None,
    '3,a,in"side,c': None,
    '3, "a",b,c': None,
    "LocationID,Borough,Zone,service_zone": None,
    " ": None,
}


def test_lookup_lines_are_parsed_or_marked_malformed_independently(spark):
    parsed_df = parse_lookup_lines(
        make_df(
            spark, make_lookup_lines(MARCH, "", *LOOKUP_LINE_CASES), "zone_lookup_lines"
        )
    )
    assert parsed_df.orderBy("line_no").select(
        "status", "locationid", *ZONE_NAME_COLUMNS
    ).collect() == [
        ("ok", *fields) if fields else ("malformed", None, None, None, None)
        for fields in LOOKUP_LINE_CASES.values()
    ]


def test_lookup_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    february_lines = make_lookup_lines(
        FEBRUARY, "1,East,Mill,Core", "20,East,Dock,", "2,a,b"
    )
    march_lines = make_lookup_lines(
        MARCH, "1,West,Mill,Core", "1,West,,Core", first_id=10
    )

    def upsert(lines, table_name):
        zones_df = make_df(spark, ZONES, "zones")
        return upserts.upsert_zone_lookup(
            zones_df,
            make_df(spark, lines, "zone_lookup_lines"),
            str(tmp_path / table_name),
        )

    single_batch_df = upsert(february_lines + march_lines, "together")
    assert sorted(single_batch_df.where("outcome <> 'unchanged'").collect()) == [
        (1, "West", None, "Core", MARCH, "updated"),
        (20, "East", "Dock", None, FEBRUARY, "inserted"),
    ]
    upsert(march_lines, "stepwise")
    upsert(february_lines, "stepwise")
    assert_same_rows(upsert(february_lines, "stepwise"), single_batch_df)


def test_history_has_one_validity_period_per_location_and_release(spark):
    lines = make_lookup_lines(FEBRUARY, "1,East,Mill,Core") + make_lookup_lines(
        MARCH, "1,a,b,c", "1,West,b,c", first_id=10
    )
    history_df = build_lookup_history(
        make_df(spark, ZONES[:1], "zones"), make_df(spark, lines, "zone_lookup_lines")
    )
    assert history_df.orderBy("valid_from").select(
        "borough", "valid_from", "valid_until"
    ).collect() == [
        ("North", None, FEBRUARY),
        ("East", FEBRUARY, MARCH),
        ("West", MARCH, None),
    ]
