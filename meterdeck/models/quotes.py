"""Fare prediction intervals for planned trips, since a point estimate does not convey uncertainty.

Uses split conformal prediction: the fare model's errors on held-out trips give an interval that
contains the actual fare with a known probability. Long trips have much larger errors than short
ones, so each distance band is calibrated separately.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.models.fare import LABEL, predict_fares, score_requests
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.quantiles import rank_values, value_at_rank
from meterdeck.sources.scratch import materialize

BAND_LIMITS_MILES = (2, 5, 10)


def _distance_band() -> Column:
    return sum(
        (F.col("trip_distance") >= limit).cast("int") for limit in BAND_LIMITS_MILES
    ).alias("band")


def compute_error_intervals(
    model: PipelineModel, calibration_trips: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Compute an error interval per distance `band` that covers `coverage_pct` percent of new trips.

    Errors are bucketed by cent and the bounds are rounded outward to whole cents. Bands with too few
    trips to guarantee the coverage are omitted.
    """
    error_cents = F.floor((F.col(LABEL) - F.col("prediction")) * 100).cast("double")
    errors = predict_fares(model, calibration_trips).select(
        _distance_band(), error_cents.alias("value")
    )
    n_ranks = F.col("value_count") + 1
    tail_count = F.floor(n_ranks * (100 - coverage_pct) / 200)
    return materialize(
        rank_values(errors, "band")
        .where(tail_count >= 1)
        .groupBy("band")
        .agg(
            (value_at_rank(tail_count) / 100).alias("low_error"),
            ((value_at_rank(n_ranks - tail_count) + 1) / 100).alias("high_error"),
        )
    )


def quote_requests(
    model: PipelineModel, intervals: DataFrame, requests: DataFrame
) -> DataFrame:
    """Score requests and add `low_fare` and `high_fare`, which are null if the prediction or interval is missing."""
    scored = score_requests(model, requests, _distance_band())
    prediction = F.col("prediction")
    return join_lookup(scored, intervals, ["band"], "left").select(
        "request_id",
        "status",
        prediction,
        (prediction + F.col("low_error")).alias("low_fare"),
        (prediction + F.col("high_error")).alias("high_fare"),
    )
