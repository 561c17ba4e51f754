"""Evaluate the linear fare model with error metrics, backtests, cross-validation and per-segment error analysis."""

from collections.abc import Sequence
from itertools import accumulate, combinations, product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.models.fare import (
    FEATURES,
    LABEL,
    MODEL_COLUMNS,
    TERM_SCHEMA,
    FareSettings,
    model_from_formula,
    prepare_model_input,
)
from meterdeck.models.linear import (
    LinearFormula,
    elastic_net,
    has_unique_fit,
    least_squares,
)
from meterdeck.models.moments import (
    Moments,
    merge_moments,
    compute_grouped_moments,
    compute_moments,
)
from meterdeck.models.split import deal
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.ranking import ascending
from meterdeck.sources.scratch import create_local_df

SAMPLE_COLUMNS = (
    "trip_distance",
    "hour_of_day",
    "trip_duration_mins",
    LABEL,
    "prediction",
)


class Trial(NamedTuple):
    """One combination of regularization parameters and its cross-validated RMSE."""

    strength: float
    l1_share: float
    cv_rmse: float


def regression_metrics(
    predictions: DataFrame, *group_cols: str, label: str = LABEL
) -> DataFrame:
    """Compute `trip_count`, `rmse`, `mae`, `bias` and `r2` in one pass. `r2` is null if all labels are equal."""
    error = F.col(label) - F.col("prediction")
    mse = F.avg(error * error)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("trip_count"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
    )


def sample_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Sample `n` actual and predicted fares, ordering by hash so the sample is representative and deterministic."""
    input_cols = SAMPLE_COLUMNS[:-1]
    return (
        predictions.select(*SAMPLE_COLUMNS)
        .orderBy(F.xxhash64(*input_cols), *ascending(*input_cols))
        .limit(n)
    )


def feature_correlations(trips: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the fare and features; null if either column is constant."""
    moments = compute_moments(trips, MODEL_COLUMNS)
    count = moments.count if moments else 0

    def get_correlation(a: int, b: int) -> float | None:
        is_defined = (
            moments is not None
            and moments.deviation[a] > 0
            and moments.deviation[b] > 0
        )
        return float(moments.correlation[a, b]) if is_defined else None

    rows = [
        (name_a, name_b, count, get_correlation(a, b))
        for (a, name_a), (b, name_b) in combinations(enumerate(MODEL_COLUMNS), 2)
    ]
    schema = "column_a string, column_b string, trip_count bigint, correlation double"
    return create_local_df(trips.sparkSession, rows, schema)


def converged_coefficients(
    trips: DataFrame, strength: float = 0.1, l1_share: float = 0.8
) -> DataFrame:
    """Return the coefficients of an elastic net fitted to convergence on all trips, with no train/test split."""
    moments = compute_moments(trips, MODEL_COLUMNS)
    terms = elastic_net(moments, strength, l1_share).terms() if moments else []
    return create_local_df(trips.sparkSession, terms, TERM_SCHEMA)


def converged_model(
    trips: DataFrame, settings: FareSettings = FareSettings()
) -> PipelineModel:
    """Fit the same elastic net as `converged_coefficients` and return it as a `PipelineModel` that can be saved."""
    moments = compute_moments(trips, (settings.label, *settings.features))
    if moments is None:
        raise ValueError("There are no trips to train the fare model on")
    return model_from_formula(
        elastic_net(moments, settings.strength, settings.l1_share), settings
    )


def errors_by_segment(
    trips: DataFrame, segment_cols: Sequence[str] = ("pulocationid", "ratecodeid")
) -> DataFrame:
    """Compare actual and predicted fares per segment, using a single least-squares fit over all trips."""
    moments = compute_moments(trips, MODEL_COLUMNS)
    prediction = (
        least_squares(moments) if moments else LinearFormula(0.0, {})
    ).predict()
    return trips.groupBy(*segment_cols).agg(
        F.count("*").alias("trip_count"),
        F.avg(LABEL).alias("avg_fare"),
        F.avg(prediction).alias("avg_prediction"),
        F.sqrt(F.avg((F.col(LABEL) - prediction) ** 2)).alias("rmse"),
    )


def backtest_by_month(trips: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, evaluating each file month with a least-squares fit on all earlier months.

    This takes two scans regardless of the number of months: one for the moments and one for the errors.
    """
    moments = compute_grouped_moments(trips, MODEL_COLUMNS, "file_month")
    months = sorted(moments)
    fits = [
        (
            month,
            history.count,
            (
                [value for _, value in least_squares(history).terms()]
                if has_unique_fit(history)
                else None
            ),
        )
        for month, history in zip(
            months[1:], accumulate(moments[month] for month in months)
        )
    ]
    formulas = create_local_df(
        trips.sparkSession,
        fits,
        "file_month date, train_rows bigint, terms array<double>",
    )
    terms = F.col("terms")
    prediction = sum(
        [terms[index] * F.col(name) for index, name in enumerate(FEATURES, start=1)],
        terms[0],
    )
    predictions = join_lookup(trips, formulas, ["file_month"]).withColumn(
        "prediction", prediction
    )
    metrics = regression_metrics(predictions, "file_month", "train_rows")
    return metrics.withColumnRenamed("trip_count", "test_rows").drop("r2")


def fold_moments(trips: DataFrame, num_folds: int = 5, seed: int = 42) -> list[Moments]:
    """Randomly split the model input into folds of roughly equal size and return the moments of each."""
    weights = {f"fold {index}": 1 / num_folds for index in range(num_folds)}
    return list(deal(prepare_model_input(trips), weights, seed).moments.values())


def cross_validate(
    folds: Sequence[Moments],
    strengths: Sequence[float] = (0.01, 0.1, 1.0),
    l1_shares: Sequence[float] = (0.0, 0.8, 1.0),
) -> list[Trial]:
    """Return grid search trials by ascending mean held-out RMSE; ties go to the higher `strength`, then `l1_share`.

    Fits and errors are both computed from the fold moments, so a larger grid needs no additional scans.
    """
    if len(folds) < 2:
        raise ValueError("There are too few trips to cross-validate the fare model")
    splits = [
        (merge_moments([*folds[:index], *folds[index + 1 :]]), fold)
        for index, fold in enumerate(folds)
    ]
    trials = [
        Trial(
            strength,
            l1_share,
            fmean(
                elastic_net(train, strength, l1_share).rmse(test)
                for train, test in splits
            ),
        )
        for strength, l1_share in product(strengths, l1_shares)
    ]
    return sorted(
        trials, key=lambda trial: (trial.cv_rmse, -trial.strength, -trial.l1_share)
    )
