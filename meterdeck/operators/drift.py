"""Distribution drift, measured as exact two-sample Kolmogorov-Smirnov (KS) distances.

The KS distance is the maximum difference between two empirical CDFs: 0 if the distributions are identical,
1 if they do not overlap. It is computed from value counts, which avoids sorting individual trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.functions import derived
from meterdeck.functions.numeric import is_finite
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.quantiles import unpivot_measures, value_counts
from meterdeck.operators.running import RunningAggregate
from meterdeck.sources.scratch import materialize

DRIFT_MEASURES = (
    "fare_amount",
    "trip_distance",
    "trip_duration_mins",
    "passenger_count",
)
REQUEST_MEASURES = (
    "trip_distance",
    "trip_duration_mins",
    "passenger_count",
    "hour_of_day",
)


def _count_and_mean(prefix: str, occurrences: Column) -> list[Column]:
    count = F.sum(occurrences)
    return [
        count.alias(f"{prefix}_count"),
        (F.sum(F.col("value") * occurrences) / count).alias(f"{prefix}_mean"),
    ]


def _ks_distances(cdf_steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the KS distance per group. `step` is a value's relative frequency, negated for one of the samples."""
    net_steps = materialize(
        cdf_steps.groupBy(*keys, "value").agg(F.sum("step").alias("step"))
    )
    cdf_diffs = RunningAggregate(keys, [F.asc("value")], F.sum, {"gap": "step"}).over(
        net_steps
    )
    return cdf_diffs.groupBy(*keys).agg(F.max(F.abs("gap")).alias("ks_distance"))


def monthly_drift(
    trips: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Return each measure's mean per monthly delivery and its KS distance from the previous delivery."""
    keys = ["file_month", "measure"]
    counts = value_counts(unpivot_measures(trips, measures, "file_month"), *keys)
    month_window = Window.partitionBy("measure").orderBy("file_month")
    monthly_stats = materialize(
        counts.groupBy(*keys)
        .agg(*_count_and_mean("trip", F.col("occurrences")))
        .withColumns(
            {
                "next_month": F.lead("file_month").over(month_window),
                "previous_month": F.lag("file_month").over(month_window),
                "previous_mean": F.lag("trip_mean").over(month_window),
            }
        )
    )

    share = F.col("occurrences") / F.col("trip_count")
    signed_shares = F.stack(
        F.lit(2), F.col("file_month"), share, F.col("next_month"), -share
    )
    cdf_steps = (
        join_lookup(counts, monthly_stats, keys)
        .select("measure", "value", signed_shares.alias("file_month", "step"))
        .where(F.col("file_month").isNotNull())
    )
    return (
        monthly_stats.where(F.col("previous_month").isNotNull())
        .join(_ks_distances(cdf_steps, keys), keys)
        .select(
            *keys,
            "previous_month",
            F.col("trip_mean").alias("mean_value"),
            "previous_mean",
            "ks_distance",
        )
    )


def request_drift(
    trips: DataFrame, requests: DataFrame, measures: Sequence[str] = REQUEST_MEASURES
) -> DataFrame:
    """Measure drift between the fare model's training trips and its prediction requests.

    Non-finite values are ignored. A measure is omitted unless both datasets have a finite value for it.
    """
    request_features = requests.withColumn(
        "hour_of_day", derived.hour_of_day("pickup_at")
    )
    is_request = F.col("is_request")
    occurrences = F.col("occurrences")
    combined = (
        unpivot_measures(trips, measures)
        .withColumn("is_request", F.lit(False))
        .unionByName(
            unpivot_measures(request_features, measures).withColumn(
                "is_request", F.lit(True)
            )
        )
    )
    counts = value_counts(
        combined.where(is_finite(F.col("value"))), "measure", "is_request"
    )
    sample_stats = materialize(
        counts.groupBy("measure")
        .agg(
            *_count_and_mean("trip", F.when(~is_request, occurrences)),
            *_count_and_mean("request", F.when(is_request, occurrences)),
        )
        .dropna(subset=["trip_count", "request_count"])
    )
    step = occurrences / F.when(is_request, F.col("request_count")).otherwise(
        -F.col("trip_count")
    )
    cdf_steps = join_lookup(counts, sample_stats, ["measure"]).withColumn("step", step)
    return sample_stats.join(_ks_distances(cdf_steps, ["measure"]), "measure")
