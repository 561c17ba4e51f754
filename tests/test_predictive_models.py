"""Tests for models with no single reference formulation, evaluated by their accuracy on holdout trips."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from meterdeck.models import categorical, clustering, forecast
from meterdeck.models.fare import FEATURES, LABEL
from meterdeck.plans import training
from meterdeck.queries import modelling
from meterdeck.schema import DROPOFF_TIME, PICKUP_TIME
from meterdeck.sources.trips import write_processed_trips
from tests.building import (
    APRIL,
    JANUARY,
    MARCH,
    MORNING,
    ZONES,
    make_clean_trips_df,
    make_df,
    generate_metered_trips,
    trip,
    write_file,
)
from tests.comparing import (
    assert_same_rows,
    column,
    expected_clean_trips,
    least_squares_errors,
    rmse,
)


def split_train_test(data_dir):
    trips = expected_clean_trips(data_dir)
    return trips[trips.file_month < MARCH], trips[trips.file_month == MARCH]


def test_categorical_fare_model_outperforms_numeric_baseline(spark, data_dir):
    train, test = split_train_test(data_dir)
    predictions = (
        modelling.categorical_fare_model(spark, data_dir).toArrow().to_pandas()
    )
    assert sorted(predictions[LABEL]) == sorted(test[LABEL])
    assert np.isfinite(predictions.prediction).all()
    assert rmse(predictions[LABEL] - predictions.prediction) < rmse(
        least_squares_errors(train, test, LABEL, FEATURES)
    )


def test_duration_model_outperforms_distance_only_baseline(spark, data_dir):
    train, test = split_train_test(data_dir)
    predictions = modelling.trip_duration_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(predictions.trip_duration_mins) == sorted(test.trip_duration_mins)
    assert predictions.predicted_mins.between(0, np.inf, inclusive="neither").all()
    baseline_errors = least_squares_errors(
        train, test, "trip_duration_mins", ["trip_distance"]
    )
    assert (
        np.abs(predictions.trip_duration_mins - predictions.predicted_mins).mean()
        < np.abs(baseline_errors).mean()
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, folder):
    rows = generate_metered_trips(300)

    def override_march_rows(get_overrides):
        return make_df(
            spark,
            [
                row | get_overrides(row) if row["file_month"] == MARCH else row
                for row in rows
            ],
        )

    raw = make_df(spark, rows)
    higher_fares = override_march_rows(lambda row: {LABEL: 2 * row[LABEL]})
    assert_same_rows(
        *(
            categorical.backtest_latest_month_fares(df, folder).drop(LABEL)
            for df in (raw, higher_fares)
        )
    )
    slower_trips = override_march_rows(
        lambda row: {DROPOFF_TIME: row[DROPOFF_TIME] + timedelta(minutes=9)}
    )
    assert_same_rows(
        *(
            categorical.backtest_latest_month_durations(df).drop("trip_duration_mins")
            for df in (raw, slower_trips)
        )
    )


def test_backtest_holds_out_latest_month_with_clean_trips_and_requires_earlier_month(
    spark,
):
    rows = [
        trip(fare_amount=0, file_month=JANUARY),
        trip(file_month=MARCH),
        trip(fare_amount=0, file_month=APRIL),
    ]
    assert categorical.backtest_latest_month_durations(make_df(spark, rows)).isEmpty()
    predictions = categorical.backtest_latest_month_durations(
        make_df(spark, rows + [trip(file_month=JANUARY)])
    )
    assert column(predictions, "predicted_mins") == pytest.approx([10.0])


def test_predicted_durations_are_finite_and_positive_when_extrapolating(spark):
    rows = [
        trip(seconds=seconds, trip_distance=miles)
        for seconds, miles in [(9000, 2.0), (90, 2.01), (9000, 2.02)]
    ]
    model = categorical.fit_duration_model(make_clean_trips_df(spark, rows))
    outliers = make_clean_trips_df(
        spark, [trip(seconds=7200, trip_distance=miles) for miles in (0.01, 99.0)]
    )
    assert all(
        0 < minutes < np.inf
        for minutes in column(
            categorical.predict_durations(model, outliers), "predicted_mins"
        )
    )


def test_reloaded_categorical_model_matches_original_including_unseen_locations(
    spark, folder
):
    model = categorical.fit_categorical_fare_model(
        make_clean_trips_df(spark, generate_metered_trips(300))
    )
    model.save(folder)
    trips = make_clean_trips_df(
        spark, generate_metered_trips(50, seed=2, places=(1, 2, 777))
    )
    predictions = categorical.CategoryModel.load(spark, folder).predict(trips)
    assert predictions.dropna(subset="prediction").count() == 50
    assert_same_rows(predictions, model.predict(trips))


def test_scoring_imputes_missing_request_duration(spark, tmp_path, folder):
    trips_path, fare_path, duration_path = (
        str(tmp_path / name) for name in ("trips", "fares", "durations")
    )
    write_processed_trips(
        make_clean_trips_df(spark, generate_metered_trips(2000, places=(2, 3))),
        trips_path,
    )
    training.train_fare_model(spark, trips_path, fare_path)
    training.train_duration_model(spark, trips_path, duration_path)

    # This five-mile trip takes 27 minutes during the day.
    base_request = trip(pulocationid=2, trip_distance=5.0, pickup_at=MORNING)
    requests = [
        base_request | {"request_id": i, "trip_duration_mins": minutes}
        for i, minutes in enumerate([27, None, 60])
    ]
    requests_path = write_file(tmp_path / "requests.parquet", requests, "fare_requests")
    scored = training.score_fare_requests(
        spark, fare_path, requests_path, folder, duration_path
    )
    typical_fare, imputed_duration_fare, slow_trip_fare = (
        row.prediction for row in sorted(scored.collect())
    )
    assert imputed_duration_fare == pytest.approx(typical_fare, rel=0.06)
    assert slow_trip_fare > typical_fare + 10


def test_forecast_covers_full_week_and_outperforms_seasonal_naive_baseline(
    spark, medium_dir
):
    trips = expected_clean_trips(medium_dir)
    counts = trips.groupby(["pulocationid", trips[PICKUP_TIME].dt.floor("h")]).size()
    result = modelling.forecast_zone_demand(spark, medium_dir).toArrow().to_pandas()

    def get_pickup_counts(hours):
        return counts.reindex(
            pd.MultiIndex.from_arrays([result.locationid, hours]), fill_value=0
        ).tolist()

    assert sorted(set(result.hour_start)) == list(
        pd.date_range("2024-03-25", periods=168, freq="h")
    )
    assert set(result.groupby("locationid").size()) == {168}
    assert result.actual_pickups.tolist() == get_pickup_counts(result.hour_start)
    assert result.week_before_pickups.tolist() == get_pickup_counts(
        result.hour_start - timedelta(weeks=1)
    )
    assert (result.forecast_pickups >= 0).all()
    errors = (
        result[["forecast_pickups", "week_before_pickups"]]
        .sub(result.actual_pickups, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_pickups < errors.week_before_pickups


def test_forecast_learns_seasonality_without_fitting_spikes_or_holdout_week(spark):
    mondays = [datetime(2024, 1, 1, 8) + timedelta(weeks=week) for week in range(13)]
    rows = [trip(monday) for monday in mondays] * 2 + [
        trip(datetime(2024, 3, 20, 22)),
        trip(mondays[-1]),
    ] * 500
    result = forecast.forecast_last_week(
        make_df(spark, rows), make_df(spark, ZONES[:1], "zones")
    )
    forecasts = dict(result.select("hour_start", "forecast_pickups").collect())
    assert forecasts.pop(mondays[-1]) == pytest.approx(2)
    assert max(forecasts.values()) < 0.5


def test_forecast_includes_first_week_of_data_and_skips_missing_months(spark):
    rows = [trip(datetime(2024, 1, 1, 8))] * 2 + [trip(datetime(2024, 3, 30))]
    result = forecast.forecast_last_week(
        make_df(spark, rows), make_df(spark, ZONES[:1], "zones")
    )
    # Two pickups averaged over eight Mondays: five in January and the first three in March.
    assert result.where("forecast_pickups > 0").collect() == [
        (1, datetime(2024, 3, 25, 8), 0, 0, 2 / 8)
    ]


def test_each_location_is_assigned_to_nearest_centroid(spark, data_dir):
    trips = expected_clean_trips(data_dir)
    counts = pd.crosstab(trips.pulocationid, trips.hour_of_day).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 24]
    result = (
        modelling.cluster_zones_by_hours(spark, data_dir)
        .orderBy("pulocationid")
        .toArrow()
        .to_pandas()
    )
    shares = np.stack(result.hour_shares)
    assert list(zip(result.pulocationid, result.pickup_count)) == list(
        counts.sum(axis=1).items()
    )
    np.testing.assert_allclose(shares, counts.div(counts.sum(axis=1), axis=0))

    assert list(result.cluster_id.unique()) == [0, 1, 2, 3]
    centroids = np.stack(
        [shares[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances[result.index, result.cluster_id], distances.min(axis=1)
    )


def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark):
    hour_by_location = {1: 23, 2: 8, 3: 23}
    rows = [
        trip(MORNING.replace(hour=hour), pulocationid=location_id)
        for location_id, hour in hour_by_location.items()
    ] * 24
    clusters = clustering.cluster_profiles(
        clustering.hourly_profiles(make_clean_trips_df(spark, rows))
    )
    assert dict(clusters.select("pulocationid", "cluster_id").collect()) == {
        1: 0,
        2: 1,
        3: 0,
    }
