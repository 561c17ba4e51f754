"""Estimate the meter's base fare, per-mile rate and per-minute rate from charged fares."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.models.evaluation import regression_metrics
from meterdeck.models.linear import (
    COLLINEARITY_TOLERANCE,
    LinearFormula,
    has_unique_fit,
    least_squares,
)
from meterdeck.models.moments import compute_grouped_moments
from meterdeck.operators.joins import join_pickup_zone
from meterdeck.sources.scratch import materialize, create_local_df

FARE, MILES, MINUTES = RATE_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "trip_duration_mins",
)
MIN_TRIPS = 10
MAX_ITERATIONS = 500

# The published fare formulas, in dollars: base, per mile and per minute.
FITTED_FORMULA = LinearFormula(3.60, {MILES: 3.02, MINUTES: 0.32})
METER_FORMULA = LinearFormula(3.00, {MILES: 2.50, MINUTES: 0.50})
PUBLISHED_FORMULAS = {"fitted": FITTED_FORMULA, "meter": METER_FORMULA}


def formula_metrics(
    trips: DataFrame, formulas: Mapping[str, LinearFormula] = PUBLISHED_FORMULAS
) -> DataFrame:
    """Compute regression metrics for each fare formula and delivery."""
    predictions = [
        F.struct(F.lit(name).alias("formula"), formula.predict().alias("prediction"))
        for name, formula in formulas.items()
    ]
    scored = trips.select("file_month", FARE, F.inline(F.array(*predictions)))
    return regression_metrics(scored, "formula", "file_month")


def borough_meter_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return published and least-squares rates per borough. Fitted rates are null if the data is insufficient."""
    miles_var = F.var_pop(MILES)
    minutes_var = F.var_pop(MINUTES)
    feature_cov = F.covar_pop(MILES, MINUTES)
    miles_fare_cov = F.covar_pop(MILES, FARE)
    minutes_fare_cov = F.covar_pop(MINUTES, FARE)
    determinant = miles_var * minutes_var - feature_cov * feature_cov
    can_fit = (
        (F.count("*") >= MIN_TRIPS)
        & (F.min(MILES) < F.max(MILES))
        & (F.min(MINUTES) < F.max(MINUTES))
        & (determinant > COLLINEARITY_TOLERANCE * miles_var * minutes_var)
    )
    fits = (
        join_pickup_zone(trips, zones, ["borough"])
        .groupBy("borough")
        .agg(
            F.count("*").alias("trip_count"),
            *[F.avg(name).alias(name) for name in RATE_COLUMNS],
            F.when(
                can_fit,
                (miles_fare_cov * minutes_var - minutes_fare_cov * feature_cov)
                / determinant,
            ).alias("per_mile"),
            F.when(
                can_fit,
                (minutes_fare_cov * miles_var - miles_fare_cov * feature_cov)
                / determinant,
            ).alias("per_minute"),
        )
        .withColumn(
            "base",
            F.col(FARE)
            - F.col("per_mile") * F.col(MILES)
            - F.col("per_minute") * F.col(MINUTES),
        )
    )
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(rate).alias("published_rate"),
            F.col(term).alias("learned_rate"),
        )
        for term, (_, rate) in zip(
            ("base", "per_mile", "per_minute"), METER_FORMULA.terms()
        )
    ]
    return fits.select("borough", "trip_count", F.inline(F.array(*terms))).select(
        "borough", "term", "trip_count", "published_rate", "learned_rate"
    )


@dataclass(frozen=True)
class _HuberEvaluation:
    """Mean Huber loss, negative gradient and curvature matrices evaluated at `rates`."""

    rates: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return a damped step: Newton at `damping` 0; at 1, reweighted least squares, which never increases loss."""
        return np.linalg.solve(
            self.inlier_curvature + damping * self.outlier_curvature, self.descent
        )

    @property
    def is_minimum(self) -> bool:
        return bool(self.descent @ self.step(1.0) < 1e-18)


def _evaluate_huber_loss(
    weighted_trips: DataFrame, rates: Mapping[date, np.ndarray], threshold: float
) -> dict[date, _HuberEvaluation]:
    """Evaluate each month's Huber loss at its own rates in a single pass, weighting rows by `count`."""
    rates_by_month = F.create_map(
        *[
            F.lit(item)
            for month, values in rates.items()
            for item in (month, values.tolist())
        ]
    )
    features = [F.lit(1.0), F.col(MILES), F.col(MINUTES)]
    prediction = sum(
        F.col("rates")[index] * feature for index, feature in enumerate(features)
    )
    error, abs_error = F.col("error"), F.abs("error")
    clipped_error = F.greatest(F.least(error, F.lit(threshold)), F.lit(-threshold))
    weights = (abs_error <= threshold).cast("double"), F.when(
        abs_error > threshold, threshold / abs_error
    ).otherwise(0.0)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    monthly_stats = (
        weighted_trips.where(F.col("file_month").isin(list(rates)))
        .withColumn("rates", rates_by_month[F.col("file_month")])
        .withColumn("error", F.col(FARE) - prediction)
        .groupBy("file_month")
        .agg(
            weighted_mean(clipped_error * (error - clipped_error / 2)),
            F.array(*[weighted_mean(clipped_error * feature) for feature in features]),
            *[
                F.array(
                    *[
                        weighted_mean(weight * (a * b))
                        for a in features
                        for b in features
                    ]
                )
                for weight in weights
            ],
        )
    )
    return {
        month: _HuberEvaluation(
            rates[month], loss, np.array(descent), *np.reshape(curvatures, (2, 3, 3))
        )
        for month, loss, descent, *curvatures in monthly_stats.collect()
    }


def _minimise_huber(
    weighted_trips: DataFrame,
    initial_rates: Mapping[date, np.ndarray],
    threshold: float,
) -> dict[date, np.ndarray]:
    """Fit all months together with damped Newton steps. Accepted steps lower the damping; rejected steps raise it."""
    best: dict[date, _HuberEvaluation] = {}
    damping = dict.fromkeys(initial_rates, 1.0)
    proposed_rates = dict(initial_rates)
    for _ in range(MAX_ITERATIONS):
        if not proposed_rates:
            return {month: result.rates for month, result in best.items()}
        for month, result in _evaluate_huber_loss(
            weighted_trips, proposed_rates, threshold
        ).items():
            if damping[month] == 1.0 or result.loss <= best[month].loss * (1 + 1e-12):
                best[month], damping[month] = result, max(damping[month] / 10, 1e-9)
            else:
                damping[month] = min(damping[month] * 100, 1.0)
        proposed_rates = {
            month: result.rates + result.step(damping[month])
            for month, result in best.items()
            if not result.is_minimum
        }
    raise RuntimeError(f"The robust fit did not converge in {MAX_ITERATIONS} passes")


def robust_meter_rates(trips: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Fit each delivery's rates with Huber regression to limit the influence of flat and mistyped fares.

    Errors beyond `threshold` dollars are penalised linearly. MLlib's Huber regression is not used because it
    estimates the threshold's scale and fits one group at a time. Meter readings are discrete, so many trips have
    identical values; each pass runs over the distinct values, weighted by their counts.
    """
    weighted_trips = materialize(trips.groupBy("file_month", *RATE_COLUMNS).count())
    trip_counts = dict(weighted_trips.groupBy("file_month").sum("count").collect())
    initial_rates = {
        month: np.array([value for _, value in least_squares(moments).terms()])
        for month, moments in compute_grouped_moments(
            weighted_trips, RATE_COLUMNS, "file_month"
        ).items()
        if trip_counts[month] >= MIN_TRIPS and has_unique_fit(moments)
    }
    rates = {
        month: values.tolist()
        for month, values in _minimise_huber(
            weighted_trips, initial_rates, threshold
        ).items()
    }
    return create_local_df(
        trips.sparkSession,
        [
            (month, trip_count, *rates.get(month, [None] * 3))
            for month, trip_count in trip_counts.items()
        ],
        "file_month date, trip_count bigint, base_fare double, per_mile double, per_minute double",
    )
