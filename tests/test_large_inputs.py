"""Tests for query plans used only on very large inputs, triggered here by lowering the size thresholds."""

import pytest
from pyspark.sql import functions as F

from meterdeck.models import split
from meterdeck.operators import candidates, joins, network, running, skew
from meterdeck.operators.running import RunningAggregate
from meterdeck.queries import all_queries
from meterdeck.sources import trips
from tests.comparing import assert_matches_sql, assert_same_rows, column

QUERIES = all_queries()


@pytest.fixture
def treat_as_large(monkeypatch, configure):
    def lower_thresholds():
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(running, "MAX_ROWS_PER_WINDOW", 20)
        monkeypatch.setattr(running, "MAX_RANGES", 12)
        monkeypatch.setattr(network, "ROUTES_PER_TASK", 60)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    return lower_thresholds


@pytest.mark.parametrize(
    "name",
    [
        "borough_hour_speeds",
        "describe_raw_measures",
        "duplicate_trip_audit",
        "fare_request_drift",
        "merge_resent_trips",
        "monthly_feature_drift",
        "peak_trips_in_progress",
        "resend_change_summary",
        "restate_report_after_resends",
        "route_fare_outliers",
        "route_travel_times",
        "trips_with_pickup_zone",
        "wait_for_next_pickup",
    ],
)
def test_range_partitioned_windows_and_shuffle_joins_match_sql(
    spark, awkward_dir, treat_as_large, name
):
    treat_as_large()
    assert_matches_sql(spark, QUERIES[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fastest_zone_paths",
        "stratified_trip_sample",
        "trip_duration_model",
        "zone_flow_rank",
    ],
)
def test_result_does_not_depend_on_broadcasts(spark, awkward_dir, treat_as_large, name):
    expected = QUERIES[name](spark, awkward_dir).toArrow()
    treat_as_large()
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_range_partitioned_running_aggregate_matches_plain_window(
    spark, treat_as_large, combine
):
    id_col = F.col("id")
    df = spark.range(600, numPartitions=4).select(
        id_col,
        F.when(id_col % 3 > 0, id_col % 2).alias("key"),
        F.when(id_col % 7 > 0, F.hash(id_col)).alias("value"),
    )
    descending_agg = RunningAggregate(
        ["key"], [id_col.desc()], combine, {"so_far": "value"}, {"overall": "value"}
    )
    treat_as_large()
    assert_same_rows(descending_agg.over(df), descending_agg.over_small_groups(df))


@pytest.mark.parametrize(
    "name", ["duplicate_trip_audit", "peak_trips_in_progress", "route_fare_outliers"]
)
def test_result_is_recomputed_after_shuffle_output_and_cache_loss(
    spark, awkward_dir, treat_as_large, name
):
    treat_as_large()
    result = QUERIES[name](spark, awkward_dir)
    expected = result.toArrow()

    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result, expected)


def largest_task_share(df):
    partition_sizes = column(df.groupBy(F.spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


@pytest.fixture
def one_hot_key(spark, treat_as_large, configure):
    treat_as_large()
    configure("spark.sql.adaptive.enabled", "false")
    return spark.range(6400, numPartitions=32).withColumn(
        "key", F.least("id", F.lit(0))
    )


@pytest.mark.parametrize("hot_key, nulls_match", [(7, False), (None, True)])
def test_large_lookup_join_distributes_hot_key_across_tasks(
    spark, one_hot_key, hot_key, nulls_match
):
    facts = one_hot_key.withColumn(
        "key", F.when(F.col("id") < 6000, hot_key).otherwise(F.col("id")).cast("int")
    )
    lookup = spark.range(6300).select(F.nullif("id", F.lit(0)).alias("key"))
    joined = joins.join_lookup(facts, lookup, ["key"], nulls_match=nulls_match)
    assert column(joined, "id") == list(range(6300))
    assert largest_task_share(joined) < 0.3


def test_running_sum_distributes_hot_key_across_tasks(one_hot_key):
    running_sums = RunningAggregate(
        ["key"], [F.asc("id")], F.sum, {"so_far": "id"}
    ).over(one_hot_key)
    assert largest_task_share(running_sums.where("so_far >= 0")) < 0.4


def test_duplicate_numbering_distributes_large_group_across_tasks(
    one_hot_key, monkeypatch
):
    monkeypatch.setattr(split, "COPIES_PER_BLOCK", 150)
    numbered = split.number_duplicates(one_hot_key.select("key"))
    assert column(numbered, "copy") == list(range(6400))
    assert largest_task_share(numbered) < 0.3


def test_write_splits_skewed_hour_partition_into_bounded_number_of_files(
    spark, folder, configure
):
    configure("spark.sql.shuffle.partitions", "24")
    df = spark.range(12_800, numPartitions=128).withColumn("hour_of_day", F.lit(18))
    trips.write_processed_trips(df, folder)
    rows_per_file = column(
        trips.read_processed_trips(spark, folder)
        .groupBy(F.col("_metadata.file_name"))
        .count(),
        "count",
    )
    assert (
        sum(rows_per_file) == 12_800
        and len(rows_per_file) <= 8
        and max(rows_per_file) <= 3200
    )


@pytest.mark.parametrize("n_rows", [4000, 20_000])
@pytest.mark.parametrize("key", ["18", "id % 24", "IF(id % 3 = 0, NULL, id % 500)"])
def test_repartition_for_write_bounds_partition_size_as_input_grows(
    spark, monkeypatch, key, n_rows
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 500)
    df = spark.range(n_rows, numPartitions=2).withColumn("key", F.expr(key))
    repartitioned = skew.repartition_for_write(df, "key")
    assert column(repartitioned, "id") == list(range(n_rows))
    assert largest_task_share(repartitioned) * n_rows <= 600


def test_precomputed_key_sizes_give_same_partitioning_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr(skew, "HASH_BUCKETS", 16)
    df = spark.range(4000, numPartitions=20).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id DIV 100)")
    )
    expected = skew.repartition_for_write(df, "key")
    actual = skew.repartition_for_write(
        df, "key", sizes=skew.collect_key_sizes(df, F.col("key")).values()
    )
    assert_same_rows(
        *(
            repartitioned.withColumn("task", F.spark_partition_id())
            for repartitioned in (actual, expected)
        )
    )


def test_repartition_for_write_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(3).selectExpr(
        "id AS _task", "id AS `a.b`", "map(id, id) AS tags", "parse_json('1') AS extra"
    )
    repartitioned = skew.repartition_for_write(df, "_task")
    assert repartitioned.dtypes == df.dtypes
    assert column(repartitioned, "_task") == [0, 1, 2]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_lookup_join_skips_shuffle_for_most_unmatched_rows(
    spark, treat_as_large, monkeypatch, how
):
    facts = spark.range(20_000).withColumn("key", F.nullif("id", F.lit(0)))
    lookup = facts.where("id % 50 = 0").select(
        F.col("key").cast("int"), F.lit(True).alias("found")
    )
    expected = joins.join_null_safe(facts, lookup, ["key"], how).toArrow()
    shuffled_counts = []
    treat_as_large()
    monkeypatch.setattr(
        joins,
        "crowding",
        lambda df, keys: shuffled_counts.append(df.count()) or F.lit(2),
    )
    assert_same_rows(joins.join_rare_keys(facts, lookup, ["key"], how), expected)
    assert 400 <= shuffled_counts[0] < 800


def test_saturated_candidate_filter_has_no_false_negatives(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(candidates, "MAX_PAGES", 1)
    monkeypatch.setattr(candidates, "WORDS_PER_PAGE", 1)
    for name in ("duplicate_trip_audit", "net_fares_after_reversals"):
        assert_matches_sql(spark, QUERIES[name], awkward_dir)
