"""Queries for the fare model, from features to scoring, and for the meter rate, duration and demand models."""

from pyspark.sql import DataFrame, SparkSession

from meterdeck.models import (
    categorical,
    clustering,
    evaluation,
    fare,
    forecast,
    meter_rates,
    quotes,
)
from meterdeck.operators import drift
from meterdeck.plans import training
from meterdeck.queries import inputs
from meterdeck.schema import TRIP_KEY
from meterdeck.sources.scratch import scratch_folder, create_local_df
from meterdeck.sources.trips import read_processed_trips

TOTAL_MODEL = fare.FareSettings(
    label="total_amount",
    features=("trip_distance", "trip_duration_mins", "tolls_amount", "airport_fee"),
    key=TRIP_KEY,
)


def fare_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare label and a vector of six features for each trip."""
    return fare.assemble_features(
        fare.prepare_model_input(inputs.trips(spark, data_dir))
    ).select(fare.LABEL, "features")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model input deterministically into about 80% training and 20% test rows."""
    return fare.split_model_rows(inputs.trips(spark, data_dir)).rows


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded trips and the fare model's input, training and test rows."""
    trips = inputs.trips(spark, data_dir)
    counts = fare.model_row_counts(trips, fare.split_model_rows(trips))
    return create_local_df(
        spark, list(counts.items()), "stage string, row_count bigint"
    )


def train_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on the published trips, save it, and return row counts, test metrics and coefficients."""
    trip_folder = inputs.prepare_published_trips(spark, data_dir)
    return training.train_fare_model(
        spark, trip_folder, scratch_folder(spark, "fare-model")
    ).to_frame(spark)


def train_model_on_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a `total_amount` model, splitting by trip key; return each trip's key, total and prediction."""
    trip_folder = inputs.prepare_published_trips(spark, data_dir)
    model_path = scratch_folder(spark, "total-model")
    training.train_fare_model(spark, trip_folder, model_path, TOTAL_MODEL)
    split = fare.split_model_rows(read_processed_trips(spark, trip_folder), TOTAL_MODEL)
    return fare.predict_fares(fare.load_fare_model(spark, model_path), split.rows)


def fare_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fare for every trip, flagging those in the test set."""
    return fare.holdout_predictions(inputs.trips(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare model's regression metrics on the training and test sets."""
    return evaluation.regression_metrics(
        fare_holdout_predictions(spark, data_dir), "split_name"
    )


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten test trips with their actual and predicted fares."""
    return evaluation.sample_predictions(
        fare_holdout_predictions(spark, data_dir).where("split_name = 'test'")
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's intercept and coefficients after saving and reloading it."""
    return fare.model_coefficients(
        spark, fare.load_fare_model(spark, inputs.prepare_fare_model(spark, data_dir))
    )


def score_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fare requests with the saved fare model."""
    model_path = inputs.prepare_fare_model(spark, data_dir)
    requests_path = inputs.path(data_dir, "fare_requests")
    return training.score_fare_requests(
        spark, model_path, requests_path, scratch_folder(spark, "scored")
    )


def quote_fare_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote fare requests with a 90% prediction interval calibrated on the test set."""
    split = fare.split_model_rows(inputs.trips(spark, data_dir))
    model = fare.fit_training_split(split)
    error_intervals = quotes.compute_error_intervals(model, split.part("test"))
    return quotes.quote_requests(
        model, error_intervals, inputs.table(spark, data_dir, "fare_requests")
    )


def fare_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the fare requests and the trips used for training."""
    return drift.request_drift(
        inputs.trips(spark, data_dir), inputs.table(spark, data_dir, "fare_requests")
    )


def fare_formula_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published fitted formula and meter rates against each month's fares."""
    return meter_rates.formula_metrics(inputs.trips(spark, data_dir))


def fare_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations among the fare and the six features."""
    return evaluation.feature_correlations(inputs.trips(spark, data_dir))


def converged_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's coefficients when fitted to convergence on all trips."""
    return evaluation.converged_coefficients(inputs.trips(spark, data_dir))


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fare model on each month, training on earlier deliveries."""
    return evaluation.backtest_by_month(inputs.trips(spark, data_dir))


def tune_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of nine regularisation settings. The best model is refitted and saved."""
    return training.tune(
        inputs.trips(spark, data_dir), scratch_folder(spark, "tuned-model")
    )


def fare_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup locations and rate codes for which a single linear model is biased."""
    return evaluation.errors_by_segment(inputs.trips(spark, data_dir))


def borough_meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's base fare and rates per mile and minute, and compare them with the published rates."""
    return meter_rates.borough_meter_rates(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def robust_meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's meter rates with a regression robust to outliers such as flat and mistyped fares."""
    return meter_rates.robust_meter_rates(inputs.trips(spark, data_dir))


def categorical_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's fares, using locations and hours as categorical features."""
    model_path = scratch_folder(spark, "categorical-model")
    return categorical.backtest_latest_month_fares(
        inputs.raw(spark, data_dir), model_path
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's trip durations from features known at pickup."""
    return categorical.backtest_latest_month_durations(inputs.raw(spark, data_dir))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per location for the last week."""
    return forecast.forecast_last_week(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir)
    )


def cluster_zones_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return clustering.cluster_profiles(
        clustering.hourly_profiles(inputs.trips(spark, data_dir))
    )
