"""Clean raw trip records and report on rejected rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions import derived, rules
from meterdeck.functions.rules import Limits
from meterdeck.operators.ranking import ascending, top_k
from meterdeck.schema import DERIVED_COLUMNS, DROPOFF_TIME, PICKUP_TIME

PREVIEW_COLUMNS = (
    PICKUP_TIME,
    "trip_distance",
    "fare_amount",
    "trip_duration_mins",
    "hour_of_day",
    "speed_mph",
)


def with_derived_columns(raw: DataFrame) -> DataFrame:
    """Add duration, speed and pickup hour. Speed uses the rounded duration."""
    with_duration = raw.withColumn(
        "trip_duration_mins", derived.trip_duration_mins(PICKUP_TIME, DROPOFF_TIME)
    )
    return with_duration.withColumns(
        {
            "speed_mph": derived.speed_mph(
                F.col("trip_distance"), F.col("trip_duration_mins")
            ),
            "hour_of_day": derived.hour_of_day(PICKUP_TIME),
        }
    )


def clean_trips(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the rows that pass every validation rule, with all input columns and the three derived columns.

    Duplicates, unknown locations and pickups outside the delivery month are retained. No shuffle
    is needed, and `raw` may be a streaming DataFrame.
    """
    return with_derived_columns(raw).where(rules.is_clean(limits))


def rejected_trips(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the rows rejected by `clean_trips`, unchanged apart from an added `failed_rules` column."""
    rejected = with_derived_columns(raw).where(~rules.is_clean(limits).eqNullSafe(True))
    return rejected.withColumn("failed_rules", rules.failed_rules(limits)).drop(
        *DERIVED_COLUMNS
    )


def cleaning_funnel(
    raw: DataFrame, *keys: Column | str, limits: Limits = Limits(), **extra_aggs: Column
) -> DataFrame:
    """Count the rows remaining after each cleaning stage in a single pass, optionally grouped by `keys`.

    `extra_aggs` maps output column names to additional aggregates over the raw rows.
    """
    counts = (
        with_derived_columns(raw)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(rules.has_valid_fields(limits)).alias("after_field_rules"),
            F.count_if(rules.is_clean(limits)).alias("clean_rows"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )
    return counts.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def rule_failure_counts(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Count, per vendor and rule, the rows that fail the rule, fail it first and fail only that rule."""
    outcome_counts = (
        with_derived_columns(raw)
        .groupBy("vendorid", rules.failed_rules(limits).alias("failed"))
        .count()
    )
    rule_names = [*rules.field_rules(limits), *rules.derived_rules(limits)]
    rule = F.col("rule_name")
    failed_rules = F.split("failed", ",")
    conditions = {
        "failed_rows": F.array_contains(failed_rules, rule),
        "first_failed_rows": failed_rules[0] == rule,
        "only_failed_rows": F.col("failed") == rule,
    }
    return (
        outcome_counts.withColumn("rule_name", F.explode(F.lit(rule_names)))
        .groupBy("vendorid", "rule_name")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def limit_sensitivity(
    raw: DataFrame,
    factors: Sequence[float] = (0.5, 0.75, 1.5, 2.0),
    limits: Limits = Limits(),
) -> DataFrame:
    """Count clean rows when each upper limit is scaled in turn by each factor, with the `change` from the baseline.

    A single scan covers all limits and factors: rows are grouped by the smallest factor at which they pass each rule.
    """
    sorted_factors = sorted({1.0, *map(float, factors)})

    def min_passing_factor(name: str) -> Column:
        scaled_limits = {
            factor: replace(limits, **{name: getattr(limits, name) * factor})
            for factor in sorted_factors
        }
        passing_factors = [
            F.when(rules.UPPER_LIMIT_RULES[name](variant), factor)
            for factor, variant in scaled_limits.items()
        ]
        return F.coalesce(*passing_factors).alias(name)

    def count_passing_rows(factor: Column) -> Column:
        max_factors = {
            name: F.when(F.col("limit_name") == name, factor).otherwise(1.0)
            for name in rules.UPPER_LIMIT_RULES
        }
        within_limits = rules.all_of(
            F.col(name) <= max_factor for name, max_factor in max_factors.items()
        )
        return F.sum(F.when(within_limits, F.col("count")).otherwise(0))

    current_limits = F.create_map(
        *[
            F.lit(item)
            for name in rules.UPPER_LIMIT_RULES
            for item in (name, getattr(limits, name))
        ]
    )
    factor = F.col("factor")
    return (
        with_derived_columns(raw)
        .where(rules.valid_amounts() & rules.required_fields())
        .groupBy(*map(min_passing_factor, rules.UPPER_LIMIT_RULES))
        .count()
        .select("*", F.explode(current_limits).alias("limit_name", "current_value"))
        .withColumn("factor", F.explode(F.lit(sorted_factors)))
        .groupBy(
            "limit_name", factor, (F.col("current_value") * factor).alias("limit_value")
        )
        .agg(
            count_passing_rows(factor).alias("clean_rows"),
            (count_passing_rows(factor) - count_passing_rows(F.lit(1.0))).alias(
                "change"
            ),
        )
    )


def preview_clean_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` earliest trips with their pickup time, distance, fare and derived columns."""
    return top_k(trips.select(*PREVIEW_COLUMNS), ascending(*PREVIEW_COLUMNS), n)
