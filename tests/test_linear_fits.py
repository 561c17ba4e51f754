"""Tests comparing linear models fitted from moments with row-level NumPy or MLlib fits."""

from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from meterdeck.models import evaluation, fare, meter_rates
from meterdeck.models.fare import FEATURES, LABEL, FareSettings
from meterdeck.models.linear import has_unique_fit, least_squares
from meterdeck.models.moments import Moments, merge_moments, compute_grouped_moments
from meterdeck.models.split import deal
from meterdeck.plans import training
from meterdeck.queries import inputs, modelling
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    ZONES,
    make_clean_trips_df,
    make_df,
    generate_metered_trips,
    trip,
)
from tests.comparing import (
    design_matrix,
    expected_clean_trips,
    least_squares_errors,
    rmse,
)


def test_merged_group_moments_are_numerically_stable_for_large_values(spark):
    df = spark.range(1000).selectExpr(
        "id % 3 AS part", "1e12 + id % 17 AS far", "sin(id) AS wave", "0.1D AS flat"
    )
    moments = merge_moments(
        compute_grouped_moments(df, ["far", "wave", "flat"], "part").values()
    )
    ids = np.arange(1000)
    assert moments.count == 1000
    np.testing.assert_allclose(
        moments.covariance[:2, :2], np.cov(ids % 17, np.sin(ids), bias=True), atol=1e-5
    )
    assert not moments.covariance[2].any()


def make_moments(values):
    return Moments(
        ("y", "a", "b", "c"),
        len(values),
        values.mean(axis=0),
        np.cov(values.T, bias=True),
    )


@settings(deadline=None, derandomize=True)
@given(arrays(float, (12, 4), elements=strategies.integers(-5, 5)))
def test_fit_from_merged_moments_is_optimal_even_with_constant_or_collinear_columns(
    values,
):
    moments = make_moments(values[:5]) + make_moments(values[5:])
    design = np.column_stack([np.ones(len(values)), values[:, 1:]])
    expected = design @ np.linalg.lstsq(design, values[:, 0], rcond=1e-10)[0]
    formula = least_squares(moments)
    np.testing.assert_allclose(
        design @ [value for _, value in formula.terms()], expected, atol=1e-8
    )
    assert formula.rmse(moments) == pytest.approx(
        rmse(values[:, 0] - expected), abs=1e-6
    )
    assert has_unique_fit(moments) == (np.linalg.matrix_rank(design) == 4)


def test_converged_model_satisfies_optimality_conditions(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    terms = dict(modelling.converged_fare_model(spark, data_dir).collect())
    features = trips[list(FEATURES)].to_numpy(float)
    coefficients = np.array([terms[name] for name in FEATURES])
    stddev = features.std(axis=0)
    residuals = trips[LABEL].to_numpy() - terms["intercept"] - features @ coefficients

    weights = coefficients * stddev
    neg_gradient = residuals @ (features - features.mean(axis=0)) / stddev / len(
        trips
    ) - 0.02 * weights / np.std(trips[LABEL])
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.08 * np.sign(weights[weights != 0]), atol=1e-9
    )
    assert (np.abs(neg_gradient[weights == 0]) <= 0.08).all()


def test_converged_coefficients_match_mllib(spark, medium_dir):
    trips = inputs.trips(spark, medium_dir)
    pipeline = fare.build_fare_pipeline(FareSettings(max_iterations=500))
    pipeline.getStages()[-1].setTol(1e-12)
    expected = dict(fare.extract_fare_formula(pipeline.fit(trips)).terms())
    assert dict(evaluation.converged_coefficients(trips).collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_converged_model_is_intercept_only_for_constant_fare(spark):
    trips = make_clean_trips_df(
        spark, [row | {"fare_amount": 10.1} for row in generate_metered_trips(30)]
    )
    assert dict(evaluation.converged_coefficients(trips).collect()) == {
        "intercept": 10.1
    } | dict.fromkeys(FEATURES, 0)


def test_backtest_matches_monthly_refit(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    results = sorted(modelling.fare_model_backtest(spark, data_dir).collect())
    assert [row.file_month for row in results] == [FEBRUARY, MARCH]
    for month, *metrics in results:
        train = trips[trips.file_month < month]
        test = trips[trips.file_month == month]
        residuals = least_squares_errors(train, test, LABEL, FEATURES)
        assert metrics == pytest.approx(
            [
                len(train),
                len(test),
                rmse(residuals),
                np.abs(residuals).mean(),
                residuals.mean(),
            ]
        )


def test_backtest_metrics_are_null_when_fit_is_not_unique(spark):
    january_rows = [
        row | {"passenger_count": 1, "file_month": JANUARY}
        for row in generate_metered_trips(30)
    ]
    result = evaluation.backtest_by_month(
        make_clean_trips_df(spark, january_rows + [trip(file_month=MARCH)])
    )
    assert result.collect() == [(MARCH, 30, 1, None, None, None)]


def test_errors_by_segment_match_global_least_squares_fit(spark, data_dir):
    trips = expected_clean_trips(data_dir).fillna({"ratecodeid": -1})
    trips["error"] = least_squares_errors(trips, trips, LABEL, FEATURES)
    expected = [
        (
            *segment,
            len(group),
            group[LABEL].mean(),
            (group[LABEL] - group.error).mean(),
            rmse(group.error),
        )
        for segment, group in trips.groupby(["pulocationid", "ratecodeid"])
    ]
    actual = modelling.fare_errors_by_segment(spark, data_dir).fillna(
        {"ratecodeid": -1}
    )
    np.testing.assert_allclose(sorted(actual.collect()), expected, atol=1e-7)


def test_cross_validation_matches_per_fold_mllib_evaluation(spark):
    input_df = fare.prepare_model_input(
        make_clean_trips_df(spark, generate_metered_trips(500))
    )
    folds = deal(input_df, dict.fromkeys("abc", 1 / 3), seed=42)

    def compute_fold_rmse(fold_name):
        train = folds.rows.where(F.col("split_name") != fold_name)
        model = fare.build_fare_pipeline(
            FareSettings(strength=1.0, max_iterations=200)
        ).fit(train)
        return (
            evaluation.regression_metrics(model.transform(folds.part(fold_name)))
            .first()
            .rmse
        )

    (trial,) = evaluation.cross_validate(
        list(folds.moments.values()), strengths=[1.0], l1_shares=[0.8]
    )
    assert trial.cv_rmse == pytest.approx(
        fmean(map(compute_fold_rmse, "abc")), rel=1e-4
    )


def test_tuning_flags_and_saves_model_with_lowest_cv_rmse(spark, data_dir, folder):
    trips = inputs.trips(spark, data_dir)
    trials = training.tune(trips, folder).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert len(trials) == 9
    assert (best_trial.cv_rmse, best_trial.model_rows) == (
        min(trial.cv_rmse for trial in trials),
        trips.count(),
    )
    saved_model = fare.load_fare_model(spark, folder).stages[-1]
    assert (saved_model.getRegParam(), saved_model.getElasticNetParam()) == (
        best_trial.strength,
        best_trial.l1_share,
    )


def test_cross_validation_breaks_ties_by_highest_regularization_and_l1_ratio(spark):
    trips = make_clean_trips_df(
        spark, [row | {"fare_amount": 10.0} for row in generate_metered_trips(100)]
    )
    assert evaluation.cross_validate(evaluation.fold_moments(trips))[0] == (
        1.0,
        1.0,
        0.0,
    )


def test_robust_rates_have_zero_huber_loss_gradient(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    results = sorted(modelling.robust_meter_rates(spark, data_dir).collect())
    assert [row[:2] for row in results] == list(
        trips.groupby("file_month").size().items()
    )
    for month, count, *rates in results:
        month_trips = trips[trips.file_month == month]
        design = design_matrix(month_trips, ["trip_distance", "trip_duration_mins"])
        np.testing.assert_allclose(
            np.clip(month_trips[LABEL] - design @ rates, -1, 1) @ design / count,
            0,
            atol=1e-6,
        )


def test_robust_rates_tolerate_flat_fare_outliers(spark):
    for row in meter_rates.robust_meter_rates(
        make_clean_trips_df(spark, generate_metered_trips(3000))
    ).collect():
        assert (row.per_mile, row.per_minute) == pytest.approx((2.5, 0.5), abs=0.06)


COLLINEAR_TRIPS = [
    trip(seconds=300 * miles, trip_distance=miles, fare_amount=5 * miles)
    for miles in range(1, 20)
]


@pytest.mark.parametrize(
    "rows",
    [generate_metered_trips(9), COLLINEAR_TRIPS, [trip()] * 12],
    ids=["few", "one line", "one point"],
)
def test_rates_are_null_for_insufficient_or_rank_deficient_data(spark, rows):
    trips = make_clean_trips_df(
        spark, [row | {"pulocationid": 1, "file_month": JANUARY} for row in rows]
    )
    assert meter_rates.robust_meter_rates(trips).collect() == [
        (JANUARY, len(rows), None, None, None)
    ]
    borough_rates = meter_rates.borough_meter_rates(
        trips, make_df(spark, ZONES, "zones")
    )
    assert [row.learned_rate for row in borough_rates.collect()] == [None] * 3
