"""Tests for cleaning rule boundary values and derived column calculations."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterdeck import Limits, clean_trips
from meterdeck.functions import derived
from meterdeck.functions.numeric import (
    percentage,
    round_mean,
    round_to_hundredths,
    rounds_below,
)
from meterdeck.operators.cleaning import rejected_trips
from tests.building import INF, MORNING, NAN, make_clean_trips_df, make_df, trip
from tests.comparing import column

CLEANING_CASES = {
    "ordinary": (trip(), ""),
    "lowest fare": (trip(fare_amount=0.01), ""),
    "highest fare": (trip(fare_amount=499.99), ""),
    "free ride": (trip(fare_amount=0), "fare"),
    "fare on the limit": (trip(fare_amount=500), "fare"),
    "missing fare": (trip(fare_amount=None), "fare"),
    "NaN fare": (trip(fare_amount=NAN), "fare"),
    "no distance": (trip(trip_distance=0), "distance"),
    "distance on the limit": (trip(seconds=7200, trip_distance=100), "distance"),
    "endless distance": (trip(trip_distance=INF), "distance"),
    "six riders": (trip(passenger_count=6), ""),
    "seven riders": (trip(passenger_count=7), "passengers"),
    "no riders": (trip(passenger_count=0), "passengers"),
    "missing riders": (trip(passenger_count=None), "passengers"),
    "negative tip": (trip(tip_amount=-0.01), "amounts"),
    "nothing billed": (trip(total_amount=0), "amounts"),
    "NaN tip and total": (trip(tip_amount=NAN, total_amount=NAN), ""),
    "missing pickup time": (trip(tpep_pickup_datetime=None), "required"),
    "missing destination": (trip(dolocationid=None), "required"),
    "unlisted location": (trip(pulocationid=999), ""),
    "ends before it starts": (trip(seconds=-60), "duration"),
    "takes no time": (trip(seconds=0), "duration"),
    "within one second": (trip(seconds=0.9), "duration"),
    "just under three hours": (trip(seconds=10799), ""),
    "three hours": (trip(seconds=10800), "duration"),
    "just under the speed limit": (trip(seconds=3600, trip_distance=99.994), ""),
    "rounds up to the speed limit": (trip(seconds=3600, trip_distance=99.995), "speed"),
    "clock years behind": (
        trip(datetime(2008, 12, 31, 23, 55), file_month=MORNING.date()),
        "",
    ),
    "several bad fields": (
        trip(seconds=0, fare_amount=-3, total_amount=-3),
        "fare,amounts",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    raw_df = make_df(
        spark,
        [
            row | {"store_and_fwd_flag": case}
            for case, (row, _) in CLEANING_CASES.items()
        ],
    )
    valid_df = clean_trips(raw_df).select("store_and_fwd_flag", F.lit(""))
    return valid_df.union(
        rejected_trips(raw_df).select("store_and_fwd_flag", "failed_rules")
    ).collect()


@pytest.mark.parametrize("case", CLEANING_CASES)
def test_row_is_either_valid_or_rejected_with_reasons(verdicts, case):
    assert [reasons for name, reasons in verdicts if name == case] == [
        CLEANING_CASES[case][1]
    ]


@pytest.mark.parametrize(
    "row, minutes, speed, hour",
    [
        pytest.param(trip(), 10.0, 12.0, 8, id="ordinary"),
        pytest.param(
            trip(seconds=1, trip_distance=0.03),
            0.02,
            90.0,
            8,
            id="speed uses the rounded duration",
        ),
        pytest.param(
            trip(MORNING.replace(microsecond=900_000), 0.2, trip_distance=0.01),
            0.02,
            30.0,
            8,
            id="whole seconds",
        ),
        pytest.param(
            trip(seconds=3600, trip_distance=1.005),
            60.0,
            1.01,
            8,
            id="half up on the decimal form",
        ),
        pytest.param(
            trip(datetime(2024, 3, 10, 2, 30), 3600),
            60.0,
            2.0,
            2,
            id="hour skipped by daylight saving",
        ),
    ],
)
def test_derived_columns(spark, row, minutes, speed, hour):
    assert make_clean_trips_df(spark, [row]).select(
        "trip_duration_mins", "speed_mph", "hour_of_day"
    ).collect() == [(minutes, speed, hour)]


def test_preserves_duplicate_rows(spark):
    assert make_clean_trips_df(spark, [trip()] * 3).count() == 3


def test_limits_are_configurable(spark):
    raw_df = make_df(
        spark,
        [trip(fare_amount=5), trip(fare_amount=700), trip(fare_amount=20, seconds=10)],
    )
    assert column(
        clean_trips(raw_df, Limits(min_fare=5, max_fare=1000)), "fare_amount"
    ) == [700]
    assert column(clean_trips(raw_df, Limits(max_speed=math.inf)), "fare_amount") == [
        5,
        20,
    ]


@pytest.fixture(scope="module")
def near_halfway(spark):
    """Return a DataFrame of every multiple of 0.001 in [0, 200) and its adjacent doubles."""
    ulp_factor = F.explode(F.lit([1.0, 1 - 2**-53, 1 + 2**-52])).alias("nudge")
    return (
        spark.range(200_000)
        .select("id", ulp_factor)
        .select((F.col("id") / 1000 * F.col("nudge")).alias("value"))
    )


def test_round_to_hundredths_matches_spark_round(near_halfway):
    value = F.col("value")
    assert (
        near_halfway.where(round_to_hundredths(value) != F.round(value, 2)).collect()
        == []
    )


@pytest.mark.parametrize("limit", [100, 65.57, 1.1, 80.123])
def test_rounds_below_matches_round_then_compare(near_halfway, limit):
    value = F.col("value")
    assert (
        near_halfway.where(
            rounds_below(value, limit) != (F.round(value, 2) < limit)
        ).collect()
        == []
    )


def test_duration_matches_spark_round_for_every_second_of_a_day(spark):
    start = F.lit("1969-12-31 12:00:00").cast("timestamp_ntz")
    minutes = derived.trip_duration_mins(
        start, start + F.make_dt_interval(secs=F.col("id"))
    )
    assert (
        spark.range(-86400, 86400)
        .where(minutes != F.round(F.col("id") / 60, 2))
        .collect()
        == []
    )


def test_means_and_percentages_round_half_up_despite_floating_point_error(spark):
    rounded = spark.range(1).select(
        round_mean(F.lit(10.074999999999999)), percentage(F.lit(23), F.lit(80))
    )
    assert rounded.collect() == [(10.08, 28.8)]
