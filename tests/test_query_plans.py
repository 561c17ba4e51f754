"""Physical plan tests for column pruning, shuffles and predicate pushdown."""

import re

import pytest

from meterdeck.queries import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "5000")
    configure("spark.sql.debug.maxToStringFields", "500")

    def explain_query(name):
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain_query


def trip_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/trips.parquet" in line
    ]


def test_cleaning_pushes_down_field_filters_without_shuffle(plan_of):
    plan = plan_of("clean_trips")
    assert "Exchange" not in plan
    for predicate in [
        "LessThan(fare_amount,500.0)",
        "LessThanOrEqual(passenger_count,6.0)",
        "IsNotNull(dolocationid)",
    ]:
        assert predicate in plan


def test_top_zones_prunes_columns_and_joins_after_aggregation(plan_of):
    plan = plan_of("top_pickup_zones")
    (scan,) = trip_scans(plan)
    assert re.search("ReadSchema: struct<(.*)>", scan).group(1).count(":") == 9
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("HashAggregate(keys=[pulocationid")
    )


@pytest.mark.parametrize(
    "name", ["trips_with_pickup_zone", "split_train_test", "fare_holdout_predictions"]
)
def test_row_level_queries_need_no_shuffle_beyond_duplicate_count(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "airport_trip_summary",
        "approx_frequent_routes",
        "borough_flow_matrix",
        "borough_hour_speeds",
        "borough_share",
        "borough_trips_as_of_release",
        "cleaning_limit_sensitivity",
        "daily_borough_trend",
        "fare_formula_metrics",
        "net_fares_after_reversals",
        "profile_raw_columns",
        "restate_report_after_resends",
        "rule_failure_counts",
        "trip_pattern_totals",
        "unmatched_location_ids",
        "zone_net_flow",
    ],
)
def test_report_scans_trips_once_without_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert len(trip_scans(plan)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
