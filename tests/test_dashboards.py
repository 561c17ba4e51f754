"""Tests for the zone lookup CSV and the exact contents of the three CSV reports."""

from pathlib import Path

import pytest

from meterdeck.plans.dashboards import export_dashboard_reports, zone_analysis_report
from meterdeck.sources.csv_files import read_zones, write_zones
from meterdeck.sources.trips import write_processed_trips
from tests.building import (
    LOOKUP_CSV,
    MORNING,
    ZONES,
    make_clean_trips_df,
    make_df,
    trip,
    write_text,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def lookup_path(tmp_path):
    return write_text(tmp_path / "lookup.csv", LOOKUP_CSV)


@pytest.fixture
def trip_folder(spark, tmp_path):
    trips = [
        trip(pulocationid=2, fare_amount=10.0),
        trip(pulocationid=3, fare_amount=17.2),
        trip(MORNING.replace(hour=23), pulocationid=1),
        trip(MORNING.replace(hour=23), pulocationid=8),
        trip(MORNING.replace(hour=0), pulocationid=999),
    ]
    write_processed_trips(make_clean_trips_df(spark, trips), str(tmp_path / "trips"))
    return str(tmp_path / "trips")


def read_report_lines(export_folder, name):
    (csv_path,) = Path(export_folder, name).glob("*.csv")
    return csv_path.read_text().splitlines()


def test_each_report_is_single_sorted_csv_with_header(
    spark, trip_folder, lookup_path, folder
):
    export_dashboard_reports(spark, trip_folder, lookup_path, folder, top_zones=1)
    export_dashboard_reports(spark, trip_folder, lookup_path, folder)
    assert read_report_lines(folder, "trips_by_hour") == [
        "hour_of_day,trip_count,avg_fare,avg_distance,avg_duration",
        "0,1,12.0,2.0,10.0",
        "8,2,13.6,2.0,10.0",
        "23,2,12.0,2.0,10.0",
    ]
    assert read_report_lines(folder, "top_pickup_zones") == [
        "Zone,Borough,pickup_count,avg_fare",
        '"Market, ""Lower""",North,2,13.6',
        "Airfield,North,1,12.0",
        "N/A,N/A,1,12.0",
    ]
    assert read_report_lines(folder, "borough_summary") == [
        "Borough,trip_count,avg_fare,avg_distance",
        "North,3,13.07,2.0",
        "N/A,1,12.0,2.0",
    ]


def test_zone_report_respects_top_zones_limit(spark, trip_folder, lookup_path):
    assert sorted(
        zone_analysis_report(spark, trip_folder, lookup_path, top_zones=1).collect()
    ) == [
        ("boroughs", 1, None, "North", 3),
        ("boroughs", 2, None, "N/A", 1),
        ("top_zones", 1, 'Market, "Lower"', "North", 2),
    ]


def test_lookup_csv_round_trip(spark, folder):
    zones = make_df(spark, ZONES, "zones")
    write_zones(zones, folder)
    assert_same_rows(read_zones(spark, folder), zones)


# Both CSV inputs are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        "LocationID,Zone,Borough,service_zone\n1,a,b,c\n",
        "LocationID,Borough,Zone,service_zone\nx1,a,b,c\n",
    ],
)
def test_rejects_lookup_with_swapped_columns_or_invalid_id(spark, tmp_path, text):
    with pytest.raises(Exception, match="lookup.csv"):
        read_zones(spark, write_text(tmp_path / "lookup.csv", text)).collect()


def test_rejects_lookup_with_duplicate_location_id(spark, tmp_path):
    with pytest.raises(ValueError, match="location 2 more than once"):
        read_zones(
            spark,
            write_text(tmp_path / "lookup.csv", LOOKUP_CSV + "2,South,Mill,Outer\n"),
        )
