"""Tests that compare sketch estimates with exact results, and stratified samples with their source trips."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterdeck.operators import sampling, sketches
from meterdeck.queries import approximate, inputs
from meterdeck.schema import PICKUP_TIME, ROUTE_KEY
from tests.building import make_clean_trips_df, generate_metered_trips, trip
from tests.comparing import assert_same_rows, expected_clean_trips, run_duckdb


def assert_within_rank_error(estimate, values, probability, error):
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1
    assert (values == estimate).any()


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    raw = run_duckdb("FROM trips", data_dir).to_pandas()
    estimates = approximate.approx_raw_quartiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for measure, probability, count, estimate in estimates:
        values = raw[measure][np.isfinite(raw[measure])]
        assert count == len(values)
        assert_within_rank_error(estimate, values, probability, 0.001)


def test_quartiles_remain_accurate_after_merging_many_sketches(spark):
    df = spark.range(1_000_000, numPartitions=40)
    for _, probability, count, estimate in sketches.approx_quartiles(
        df, ["id"]
    ).collect():
        assert estimate / count == pytest.approx(probability, abs=0.001)


def test_duration_quantiles_from_monthly_sketches_are_within_rank_error(
    spark, data_dir
):
    durations = dict(
        list(expected_clean_trips(data_dir).groupby("pulocationid").trip_duration_mins)
    )
    estimates = approximate.approx_zone_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(durations)
    for location, probability, count, estimate in estimates:
        assert count == len(durations[location])
        assert_within_rank_error(estimate, durations[location], probability, 0.005)


def test_distinct_routes_from_daily_sketches_are_within_five_percent(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    days = trips[PICKUP_TIME].dt.date
    periods = {("all", None): trips}
    periods |= {("day", day): rows for day, rows in trips.groupby(days)}
    periods |= {
        ("month", month): rows
        for month, rows in trips.groupby(days.map(lambda day: day.replace(day=1)))
    }
    for grain, start, count, estimate in approximate.approx_distinct_routes(
        spark, data_dir
    ).collect():
        rows = periods.pop((grain, start))
        assert count == len(rows)
        assert estimate == pytest.approx(
            rows.groupby(list(ROUTE_KEY)).ngroups, rel=0.05
        )
    assert not periods


def assert_frequent_routes_found(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (row.pulocationid, row.dolocationid): row.approx_trips for row in actual
    }
    assert {row.total_trips for row in actual} == {total}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert exact_counts[route] >= 0.001 * total
        assert estimate == pytest.approx(exact_counts[route], abs=0.001 * total)


def test_detects_frequent_routes_and_estimates_counts(spark, data_dir):
    exact_counts = (
        expected_clean_trips(data_dir).groupby(list(ROUTE_KEY)).size().to_dict()
    )
    assert_frequent_routes_found(
        approximate.approx_frequent_routes(spark, data_dir).collect(), exact_counts
    )


def test_detects_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    pickup_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS pulocationid"
    trips = spark.range(200_000, numPartitions=3).selectExpr(
        pickup_expr, "7L AS dolocationid"
    )
    exact_counts = trips.toArrow().to_pandas().value_counts().to_dict()
    assert_frequent_routes_found(
        sketches.frequent_routes(trips).collect(), exact_counts
    )


def test_sample_is_subset_with_correct_stratum_sizes_and_weights(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    sample = approximate.stratified_trip_sample(spark, data_dir).toArrow().to_pandas()
    columns = list(sampling.SAMPLE_COLUMNS)
    assert Counter(sample[columns].itertuples(index=False)) <= Counter(
        trips[columns].itertuples(index=False)
    )

    fares = trips.groupby("pulocationid").fare_amount
    weights = sample.groupby("pulocationid").sample_weight
    n_trips, n_sampled = fares.size(), weights.size()
    assert n_sampled.equals(n_trips.clip(upper=100))
    np.testing.assert_allclose(weights.sum(), n_trips)
    standard_error = np.sqrt(
        (n_trips * (n_trips - n_sampled) * fares.var() / n_sampled).sum()
    ) / len(trips)
    estimate = np.average(sample.fare_amount, weights=sample.sample_weight)
    assert estimate == pytest.approx(trips.fare_amount.mean(), abs=4 * standard_error)


def test_sample_depends_on_seed_not_partitioning_or_row_order(spark, awkward_dir):
    trips = inputs.trips(spark, awkward_dir)
    sample = sampling.stratified_sample(trips, 20)
    assert_same_rows(
        sampling.stratified_sample(
            trips.repartition(5).sortWithinPartitions(F.rand(1)), 20
        ),
        sample,
    )
    assert (
        not sampling.stratified_sample(trips, 20, seed=43).exceptAll(sample).isEmpty()
    )


def test_pre_shuffle_filter_does_not_change_sample(spark, medium_dir, monkeypatch):
    sample = approximate.stratified_trip_sample(spark, medium_dir).toArrow()
    # With one bucket, the upper bound on any row's duplicate count is the total trip count, so nothing is filtered out.
    monkeypatch.setattr(sampling, "HASH_BUCKETS", 1)
    assert_same_rows(approximate.stratified_trip_sample(spark, medium_dir), sample)


def test_duplicate_trips_are_sampled_proportionally(spark):
    trips = make_clean_trips_df(
        spark,
        generate_metered_trips(2000, places=(2,))
        + [trip(pulocationid=2, fare_amount=400)] * 1000,
    )
    assert sampling.stratified_sample(trips, 300).where(
        "fare_amount = 400"
    ).count() == pytest.approx(100, abs=30)
