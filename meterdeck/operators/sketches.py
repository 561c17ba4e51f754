"""Approximate aggregations using Spark's built-in sketches, which are mergeable and bounded in size.

Each sketch is sized so that its operator's documented error bound is about six standard deviations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.clock import month_of
from meterdeck.functions.numeric import is_finite
from meterdeck.operators.totals import sum_exprs
from meterdeck.schema import PICKUP_TIME, PROFILED_MEASURES, ROUTE_KEY
from meterdeck.sources.scratch import create_local_df

QUARTILE_SKETCH_K = 8192
DURATION_SKETCH_K = 1600
ROUTE_SKETCH_LG_K = 14

# Whole-table sketches are merged in two stages, so no task receives one from every input partition.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _quantiles(
    sketch_column: str,
    count_column: str,
    probabilities: Sequence[float],
    output_column: str,
) -> Column:
    """Generate one (`probability`, `output_column`) row per probability; the estimate is null for an empty sketch."""
    estimates = [
        F.struct(
            F.lit(p).alias("probability"),
            F.when(
                F.col(count_column) > 0,
                F.kll_sketch_get_quantile_double(sketch_column, F.lit(p)),
            ).alias(output_column),
        )
        for p in probabilities
    ]
    return F.inline(F.array(*estimates))


def approx_quartiles(
    df: DataFrame, measures: Sequence[str] = PROFILED_MEASURES
) -> DataFrame:
    """Estimate quartiles of each measure's finite values within 0.1% rank error, in one pass without sorting."""

    def build_summary_expr(name: str) -> Column:
        finite_value = F.when(is_finite(F.col(name)), F.col(name).cast("double"))
        sketch = F.kll_sketch_agg_double(finite_value, QUARTILE_SKETCH_K)
        return F.struct(
            F.count(finite_value).alias("values"), sketch.alias("sketch")
        ).alias(name)

    merged_sketches = (
        df.select(*measures, _merge_group())
        .groupBy("merge_group")
        .agg(*map(build_summary_expr, measures))
        .unpivot([], list(measures), "measure", "summary")
        .groupBy("measure")
        .agg(
            F.sum("summary.values").alias("value_count"),
            F.kll_merge_agg_double("summary.sketch", QUARTILE_SKETCH_K).alias("sketch"),
        )
    )
    measures_df = create_local_df(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    quartiles = _quantiles("sketch", "value_count", (0.25, 0.5, 0.75), "approx_value")
    measure_sketches = measures_df.join(merged_sketches, "measure", "left").fillna(
        {"value_count": 0}
    )
    return measure_sketches.select("measure", "value_count", quartiles).select(
        "measure", "probability", "value_count", "approx_value"
    )


def duration_sketches(trips: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of trip durations per delivery and pickup location."""
    return trips.groupBy("file_month", "pulocationid").agg(
        F.count("*").alias("trip_count"),
        F.kll_sketch_agg_double("trip_duration_mins", DURATION_SKETCH_K).alias(
            "sketch"
        ),
    )


def duration_quantiles(
    sketches: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Estimate duration quantiles per location from any set of `duration_sketches`, within 0.5% rank error."""
    merged_sketches = sketches.groupBy("pulocationid").agg(
        *sum_exprs("trip_count"),
        F.kll_merge_agg_double("sketch", DURATION_SKETCH_K).alias("sketch"),
    )
    quantiles = _quantiles("sketch", "trip_count", probabilities, "approx_minutes")
    return merged_sketches.select("pulocationid", "trip_count", quantiles).select(
        "pulocationid", "probability", "trip_count", "approx_minutes"
    )


def route_sketches(trips: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of routes per pickup date."""
    return trips.groupBy(F.to_date(PICKUP_TIME).alias("pickup_date")).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), ROUTE_SKETCH_LG_K).alias("sketch"),
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from `route_sketches`, within 5%."""
    grain = F.when(F.grouping("pickup_date") == 0, "day").when(
        F.grouping("month") == 0, "month"
    )
    return (
        sketches.withColumn("month", month_of("pickup_date"))
        .rollup("month", "pickup_date")
        .agg(
            grain.otherwise("all").alias("grain"),
            *sum_exprs("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_routes"),
        )
        .select(
            "grain",
            F.coalesce("pickup_date", "month").alias("period_start"),
            "trip_count",
            "approx_routes",
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all routes with at least `min_share` of the trips and none with less than half that, using one sketch.

    A frequent-items sketch with m counters has an error below 3.5 / m of all trips. It is sized for an
    error under a quarter of `min_share`, and the cutoff is midway between the two thresholds.
    """
    n_counters = int(3.5 / (min_share / 4)) + 1
    route = F.concat_ws(" ", *ROUTE_KEY)
    merged_sketch = (
        trips.select(route.alias("route"), _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total_trips"),
            F.call_function(
                "approx_top_k_accumulate", "route", F.lit(n_counters)
            ).alias("sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            *sum_exprs("total_trips"),
            F.call_function("approx_top_k_combine", "sketch", F.lit(n_counters)).alias(
                "sketch"
            ),
        )
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", F.lit(n_counters))
    )
    location_ids = F.split("item", " ").cast("array<bigint>")
    return (
        merged_sketch.select("total_trips", top_items)
        .where(F.col("count") >= 0.75 * min_share * F.col("total_trips"))
        .select(location_ids[0], location_ids[1], "total_trips", "count")
        .toDF(*ROUTE_KEY, "total_trips", "approx_trips")
    )
