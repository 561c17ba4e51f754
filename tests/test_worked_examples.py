"""Small test cases with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from meterdeck.operators import (
    audits,
    demand,
    drift,
    earnings,
    fleet,
    profiling,
    reports,
    routes,
)
from meterdeck.sources.csv_files import read_zones
from tests.building import (
    FEBRUARY,
    JANUARY,
    MORNING,
    NAN,
    ZONES,
    make_clean_trips_df,
    make_df,
    trip,
    write_text,
)


def after(**elapsed):
    return MORNING + timedelta(**elapsed)


def test_ties_are_broken_by_earliest_hour_and_zone_name(spark):
    trip_specs = [(0, 20, 4), (1, 10, 2), (1, 12, 3), (2, 15, 1), (2, 25.004, 1)]
    trips_df = make_clean_trips_df(
        spark,
        [
            trip(after(hours=hour), fare_amount=fare, pulocationid=location_id)
            for hour, fare, location_id in trip_specs
        ],
    )
    assert reports.busiest_hour(trips_df).collect() == [(9, 2)]
    assert reports.highest_fare_hour(trips_df).collect() == [(8, 20, 1)]
    assert reports.top_pickup_location(
        trips_df, make_df(spark, ZONES, "zones")
    ).collect() == [("Airfield", "North", 2)]


def test_quartiles_interpolate_and_ignore_null_and_nan(spark):
    raw_df = make_df(
        spark, [trip(fare_amount=fare) for fare in (4, 1, NAN, 3, None, 2)]
    )
    (row,) = profiling.describe_numeric(raw_df, ["fare_amount"]).collect()
    assert row[1:] == pytest.approx((4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4))


def test_distinct_values_are_case_sensitive_and_distinguish_null_from_nan(spark):
    pairs = [(0.0, "N"), (-0.0, "n"), (NAN, "N"), (NAN, ""), (None, None)]
    raw_df = make_df(
        spark, [trip(extra=extra, store_and_fwd_flag=flag) for extra, flag in pairs]
    )
    value_counts = profiling.distinct_values(
        raw_df, "vendorid", "extra", "store_and_fwd_flag"
    ).collect()
    assert sorted(
        " ".join(repr(value) for value in row[1:] if value is not None)
        for row in value_counts
    ) == sorted(["1 5", "0.0 2", "nan 2", "1", "'N' 2", "'n' 1", "'' 1", "1"])


def test_one_hour_pickup_wait_limit_is_inclusive(spark):
    rows = [
        trip(dolocationid=2),
        trip(dolocationid=3),
        trip(after(minutes=70), pulocationid=2, dolocationid=4),
        trip(after(minutes=70, microseconds=1), pulocationid=3, dolocationid=4),
    ]
    waits_df = fleet.wait_for_next_pickup(make_clean_trips_df(spark, rows))
    assert sorted(waits_df.collect()) == [
        (2, 8, 1, 1, 3600),
        (3, 8, 1, 0, None),
        (4, 9, 2, 0, None),
    ]


def test_adjacent_trips_are_not_counted_as_concurrent(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(after(minutes=minutes)) for minutes in (0, 10, 20, 25, 30)]
    )
    assert fleet.peak_trips_in_progress(trips_df).collect() == [
        (MORNING.date(), 5, 2, after(minutes=25))
    ]


def test_each_reversal_cancels_one_trip_with_matching_key_and_amount(spark):
    fares = {1: [10, 10, 10, -10, -11], None: [20, -20, -20], 2: [30], 3: [-30]}
    raw_df = make_df(
        spark,
        [
            trip(vendorid=vendor, fare_amount=fare)
            for vendor in fares
            for fare in fares[vendor]
        ],
    )
    assert audits.net_fares_after_reversals(raw_df).collect() == [(1, 5, 2, 80, 50)]


def test_duplicates_are_counted_by_trip_key(spark):
    rows = [trip(), trip(fare_amount=9), trip(file_month=FEBRUARY), trip(vendorid=2)]
    assert [
        row[5:]
        for row in audits.find_duplicate_trips(
            make_clean_trips_df(spark, rows)
        ).collect()
    ] == [(3, 2, 2, JANUARY)]


def test_seven_day_average_counts_days_without_trips(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(after(days=day)) for day in (0, 0, 6, 7, 7, 7)]
    )
    trend = sorted(
        demand.daily_borough_trend(trips_df, make_df(spark, ZONES, "zones")).collect()
    )
    assert [row[2:] for row in trend] == [
        (2, 24, 2 / 7, 0),
        (1, 12, 3 / 7, 0),
        (3, 36, 4 / 7, 2),
    ]


def test_spike_must_exceed_three_times_baseline_count(spark):
    baseline_trips = [
        trip(after(weeks=week), pulocationid=location_id)
        for week in (-1, 1, 2, 3)
        for location_id in (1, 1, 2, 2)
    ]
    raw_df = make_df(
        spark, baseline_trips + [trip(pulocationid=1)] * 6 + [trip(pulocationid=2)] * 7
    )
    assert demand.demand_spikes(raw_df).collect() == [(2, MORNING, 7, 2)]


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    fares = {MORNING: (1, 2, 3, 4), datetime(2024, 2, 5): (3, 4, 5, 6, 7)}
    trips_df = make_clean_trips_df(
        spark,
        [trip(pickup, fare_amount=fare) for pickup in fares for fare in fares[pickup]],
    )
    (row,) = drift.monthly_drift(trips_df, ["fare_amount"]).collect()
    assert row == (FEBRUARY, "fare_amount", JANUARY, 5, 2.5, pytest.approx(1 - 2 / 5))


def test_earnings_sum_fares_and_valid_tips(spark):
    trips_df = make_clean_trips_df(
        spark,
        [
            trip(fare_amount=10, tip_amount=2),
            trip(seconds=1200, fare_amount=18, tip_amount=NAN),
        ],
    )
    assert earnings.zone_hour_earnings(trips_df).collect() == [(1, 8, 2, 30, 60, 7.5)]
    assert earnings.tip_rates(trips_df, make_df(spark, ZONES, "zones")).collect() == [
        ("North", 1, 1, 1, 2, 0.2)
    ]


def test_route_quantiles_interpolate_and_values_on_iqr_fence_are_not_outliers(spark):
    fares = (10, 10, 10, 11, 11, 11, 12, 12, 18, 18.01)
    trips_df = make_clean_trips_df(
        spark,
        [trip(seconds=60 * (10 + i), fare_amount=fare) for i, fare in enumerate(fares)],
    )
    assert tuple(routes.route_travel_times(trips_df).first()) == pytest.approx(
        (1, 2, 10, 14.5, 18.1, 11)
    )
    assert [row[4:] for row in routes.route_fare_outliers(trips_df).collect()] == [
        (18.01, 10, 10, 12, "high")
    ]


def test_lookup_schema_inference_preserves_extra_columns_in_any_order(spark, tmp_path):
    lines = [
        "Zone,Area,LocationID,Stands,Borough,service_zone",
        '"007",1,1,4,"N/A",""',
        '"12",2.5,2,," B ",',
    ]
    zones_df = read_zones(
        spark, write_text(tmp_path / "lookup.csv", "\n".join(lines)), infer=True
    )
    assert [dtype for _, dtype in zones_df.dtypes] == [
        "string",
        "double",
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert zones_df.collect() == [
        ("007", 1, 1, 4, "N/A", None),
        ("12", 2.5, 2, None, " B ", None),
    ]
    assert reports.top_pickup_location(
        make_clean_trips_df(spark, [trip()]), zones_df
    ).collect() == [("007", "N/A", 1)]
