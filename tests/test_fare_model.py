"""Tests for the linear fare model: train/test split, MLlib parity, accuracy, persistence and scoring."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from meterdeck.models import evaluation, fare, quotes
from meterdeck.models.fare import FEATURES, LABEL, MODEL_COLUMNS, FareSettings
from meterdeck.models.moments import compute_moments
from meterdeck.models.split import train_test_split
from meterdeck.plans import training
from meterdeck.queries import inputs, modelling, streams
from meterdeck.schema import PICKUP_TIME, TRIP_KEY
from tests.building import make_clean_trips_df, generate_metered_trips, trip
from tests.comparing import (
    assert_same_rows,
    design_matrix,
    expected_clean_trips,
    least_squares_errors,
    rmse,
    run_duckdb,
)


def get_model_terms(model):
    return [value for _, value in fare.extract_fare_formula(model).terms()]


def assert_rmse_near_least_squares(trips, predictions):
    assert rmse(trips[LABEL] - predictions) <= 0.2 + 1.05 * rmse(
        least_squares_errors(trips, trips, LABEL, FEATURES)
    )


def test_split_preserves_rows_and_train_ratio_per_hour(spark, data_dir):
    split_df = modelling.split_train_test(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"),
        inputs.trips(spark, data_dir).select(*MODEL_COLUMNS),
    )
    ratio_expr = F.avg((F.col("split_name") == "train").cast("int"))
    for _, row_count, train_ratio in (
        split_df.rollup("hour_of_day").agg(F.count("*"), ratio_expr).collect()
    ):
        assert abs(train_ratio - 0.8) <= 0.01 + 2 / math.sqrt(row_count)


def test_split_depends_on_seed_not_partitioning_or_row_order(spark, data_dir):
    trips = inputs.trips(spark, data_dir)
    split_df = fare.split_model_rows(trips).rows
    assert_same_rows(
        fare.split_model_rows(
            trips.repartition(5).sortWithinPartitions(F.rand(1))
        ).rows,
        split_df,
    )
    assert (
        not fare.split_model_rows(trips, FareSettings(seed=43))
        .rows.exceptAll(split_df)
        .isEmpty()
    )


def test_split_assigns_duplicates_independently_without_reassigning_other_rows(spark):
    rows = generate_metered_trips(300) * 2
    before, after = (
        fare.split_model_rows(
            make_clean_trips_df(spark, rows + rows[:1] * n_duplicates)
        )
        for n_duplicates in (0, 2000)
    )
    assert before.rows.exceptAll(after.rows).isEmpty()
    assert after.size("train") - before.size("train") == pytest.approx(1600, abs=90)


def test_split_ratio_holds_with_one_heavily_duplicated_row(spark):
    split = train_test_split(
        spark.range(150_000).selectExpr("if(id < 50000, -1, id div 2) AS value")
    )
    assert split.size("train") == pytest.approx(120_000, rel=0.01)
    assert split.size("train") + split.size("test") == 150_000


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    split = train_test_split(
        spark.range(9000).selectExpr("nullif(id div 3, 0) AS rider", "id"),
        key=["rider"],
    )
    assert split.rows.select("rider", "split_name").distinct().count() == 3000
    assert split.size("train") == pytest.approx(7200, abs=300)


def test_custom_column_model_preserves_trip_key_and_has_near_optimal_rmse(
    spark, small_dir
):
    label = modelling.TOTAL_MODEL.label
    features = modelling.TOTAL_MODEL.features
    predictions = (
        modelling.train_model_on_chosen_columns(spark, small_dir).toArrow().to_pandas()
    )
    assert list(predictions.columns) == [
        *TRIP_KEY,
        label,
        *features,
        "split_name",
        "prediction",
    ]
    assert (
        len(predictions)
        == np.isfinite(expected_clean_trips(small_dir)[[label, *features]])
        .all(axis=1)
        .sum()
    )
    train = predictions[predictions.split_name == "train"]
    ols_rmse = rmse(least_squares_errors(train, train, label, features))
    assert rmse(train[label] - train.prediction) <= 0.2 + 1.05 * ols_rmse


def test_training_summary_is_accurate_or_absent(spark):
    split = fare.split_model_rows(
        make_clean_trips_df(spark, generate_metered_trips(100))
    )
    assert fare.fit_fare_model(split.part("train")).stages[
        -1
    ].summary.numInstances == split.size("train")
    assert not fare.fit_training_split(split).stages[-1].hasSummary


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("meterdeck.models.linear.MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        evaluation.converged_coefficients(
            make_clean_trips_df(spark, generate_metered_trips(100))
        )


def test_split_ratio_holds_when_all_rows_are_heavily_duplicated(spark):
    df = spark.range(3_000_000).selectExpr(
        "id % 30000 AS value", "int(id % 30000 % 24) AS hour_of_day"
    )
    ratio_expr = F.avg((F.col("split_name") == "train").cast("int"))
    for _, train_ratio in (
        train_test_split(df).rows.groupBy("hour_of_day").agg(ratio_expr).collect()
    ):
        assert train_ratio == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize(
    "settings",
    [FareSettings(), FareSettings(strength=0), FareSettings(strength=1, l1_share=1)],
)
def test_fit_from_moments_matches_mllib_fit_on_rows(spark, medium_dir, settings):
    input_df = fare.prepare_model_input(inputs.trips(spark, medium_dir))
    expected = get_model_terms(fare.build_fare_pipeline(settings).fit(input_df))
    moments_model = fare.fit_from_moments(
        spark, compute_moments(input_df, MODEL_COLUMNS), settings
    )
    assert get_model_terms(moments_model) == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_constant_features_have_zero_coefficients(spark):
    rows = [
        trip(trip_distance=miles, fare_amount=3 + 2.5 * miles) for miles in range(1, 12)
    ]
    intercept, per_mile, *other_coefficients = get_model_terms(
        fare.fit_fare_model(make_clean_trips_df(spark, rows))
    )
    assert (intercept, per_mile) == pytest.approx((3, 2.5), abs=0.25)
    assert other_coefficients == [0] * 5


@pytest.mark.parametrize("count", [1, 30])
def test_constant_fare_yields_intercept_only_model(spark, count):
    rows = [row | {"fare_amount": 10.1} for row in generate_metered_trips(count)]
    assert get_model_terms(
        fare.fit_fare_model(make_clean_trips_df(spark, rows))
    ) == pytest.approx([10.1] + [0] * 6)


def test_reloaded_model_matches_original_mllib_predictions(spark, small_dir, folder):
    input_df = fare.prepare_model_input(inputs.trips(spark, small_dir))
    model = fare.fit_fare_model(input_df, FareSettings(strength=0))
    fare.save_fare_model(fare.fit_fare_model(input_df), folder)
    fare.save_fare_model(model, folder)
    reloaded_predictions = fare.predict_fares(
        fare.load_fare_model(spark, folder), input_df
    )
    assert (
        reloaded_predictions.collect()
        == model.transform(input_df).drop("features").collect()
    )


def test_predict_propagates_missing_values_and_preserves_other_columns(spark):
    model = fare.model_from_formula(
        fare.LinearFormula(1.0, {"miles": 2.0}), FareSettings(features=("miles",))
    )
    df = spark.sql(
        "SELECT *, 'own' AS features, 0 AS prediction FROM VALUES (3D), (NULL), (double('NaN')) t(miles)"
    )
    predictions = fare.predict_fares(model, df)
    assert predictions.columns == df.columns
    actual = [(row.features, str(row.prediction)) for row in predictions.collect()]
    assert actual == [("own", "7.0"), ("own", "None"), ("own", "nan")]
    assert model.transform(df.select("miles")).columns == [
        "miles",
        "features",
        "prediction",
    ]


def test_training_report_matches_mllib_on_the_same_split(
    spark, medium_dir, folder, caplog
):
    trips = inputs.trips(spark, medium_dir)
    with caplog.at_level(logging.INFO, "meterdeck"):
        report = training.train(trips, folder)
    assert len(caplog.messages[0].splitlines()) == 2 + 10

    split = fare.split_model_rows(trips)
    model = fare.build_fare_pipeline().fit(split.part("train"))
    assert [report.intercept, *report.coefficients.values()] == pytest.approx(
        get_model_terms(model), rel=1e-6, abs=1e-9
    )
    predictions = model.transform(split.part("test"))
    assert report.test_rows == predictions.count()
    for metric in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(labelCol=LABEL, metricName=metric).evaluate(
            predictions
        )
        assert getattr(report, metric) == pytest.approx(expected)


def test_rows_with_missing_features_are_loaded_but_excluded_from_model(spark, folder):
    trips = make_clean_trips_df(spark, generate_metered_trips(40) + [trip(vendorid=2)])
    report = training.train(
        trips.withColumn(
            "passenger_count", F.expr("if(vendorid = 2, double('NaN'), 1)")
        ),
        folder,
    )
    assert (report.loaded_rows, report.model_rows) == (41, 40)


def test_training_covers_all_trips_and_has_near_optimal_rmse(spark, data_dir):
    report = modelling.train_fare_model(spark, data_dir).first()
    trips = expected_clean_trips(data_dir)
    assert (
        report.loaded_rows
        == report.model_rows
        == report.train_rows + report.test_rows
        == len(trips)
    )
    for stage, row_count in modelling.model_row_counts(spark, data_dir).collect():
        assert report[stage] == row_count
    terms = [report.intercept, *(report[f"coef_{name}"] for name in FEATURES)]
    assert_rmse_near_least_squares(trips, design_matrix(trips, FEATURES) @ terms)


def test_holdout_predictions_metrics_and_sample_are_consistent(spark, data_dir):
    predictions = (
        modelling.fare_holdout_predictions(spark, data_dir).toArrow().to_pandas()
    )
    train = predictions[predictions.split_name == "train"]
    assert_rmse_near_least_squares(train, train.prediction)

    for metrics in modelling.regression_metrics(spark, data_dir).collect():
        residuals = (predictions[LABEL] - predictions.prediction)[
            predictions.split_name == metrics.split_name
        ]
        expected = (len(residuals), rmse(residuals), residuals.mean())
        assert (metrics.trip_count, metrics.rmse, metrics.bias) == pytest.approx(
            expected, abs=1e-8
        )

    sample = modelling.sample_predictions(spark, data_dir).drop("prediction").collect()
    test = predictions[predictions.split_name == "test"][
        list(evaluation.SAMPLE_COLUMNS[:-1])
    ]
    assert len(sample) == 10
    assert set(sample) <= set(test.itertuples(index=False))


@pytest.mark.parametrize(
    "query", [modelling.score_fare_requests, streams.stream_score_fare_requests]
)
def test_requests_are_scored_with_saved_model_or_marked_incomplete(
    spark, awkward_dir, query
):
    terms = [
        row.coefficient
        for row in modelling.model_coefficients(spark, awkward_dir).collect()
    ]
    sql = "SELECT *, hour(pickup_at) AS hour_of_day FROM fare_requests ORDER BY request_id"
    requests = run_duckdb(sql, awkward_dir).to_pandas()
    features = design_matrix(requests, FEATURES)
    is_complete = np.isfinite(features).all(axis=1)

    scored = query(spark, awkward_dir).orderBy("request_id").toArrow().to_pandas()
    np.testing.assert_array_equal(
        scored[["request_id", "hour_of_day"]], requests[["request_id", "hour_of_day"]]
    )
    assert list(scored.status) == list(np.where(is_complete, "scored", "incomplete"))
    assert scored.prediction[~is_complete].isna().all()
    np.testing.assert_allclose(
        scored.prediction[is_complete], features[is_complete] @ terms
    )


def test_prediction_intervals_cover_90_percent_of_test_fares(spark):
    train, calibration, test = (
        make_clean_trips_df(spark, generate_metered_trips(4000, seed))
        for seed in (1, 2, 3)
    )
    model = fare.fit_fare_model(train)
    # Use the actual fare as the request ID so it is returned alongside the prediction interval.
    requests = test.withColumnsRenamed({LABEL: "request_id", PICKUP_TIME: "pickup_at"})
    quotes_df = quotes.quote_requests(
        model, quotes.compute_error_intervals(model, calibration), requests
    )
    assert quotes_df.where(
        "request_id BETWEEN low_fare AND high_fare"
    ).count() / 4000 == pytest.approx(0.9, abs=0.02)


def test_error_intervals_require_enough_calibration_trips(spark):
    trips = make_clean_trips_df(
        spark, [trip(fare_amount=amount) for amount in range(10, 29)]
    )
    model = fare.fit_fare_model(trips)
    assert quotes.compute_error_intervals(model, trips.limit(18)).isEmpty()
    assert tuple(quotes.compute_error_intervals(model, trips).first()) == pytest.approx(
        (1, -9, 9), abs=0.011
    )


def test_every_request_is_quoted_once(spark, medium_dir):
    quotes_df = modelling.quote_fare_ranges(spark, medium_dir)
    assert_same_rows(
        quotes_df.select("request_id"),
        inputs.table(spark, medium_dir, "fare_requests").select("request_id"),
    )
    outcomes = set(quotes_df.selectExpr("status", "low_fare < high_fare").collect())
    assert outcomes == {("scored", True), ("incomplete", None)}
