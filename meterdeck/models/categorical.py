"""Fare and duration models that treat hours and locations as categorical features.

A model is a linear formula plus corrections: an offset per hour, then an offset and a rate per mile for
each pickup location, drop-off location and route, each fitted to the residuals of the previous stages.
Corrections are shrunk towards zero for categories with few trips, and unseen categories get no correction.
Fitting takes two scans and shuffles one row per route, regardless of the number of trips or locations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions import derived
from meterdeck.functions.numeric import is_finite
from meterdeck.functions.rules import Limits
from meterdeck.models.fare import LABEL, MODEL_COLUMNS, TERM_SCHEMA
from meterdeck.models.linear import LinearFormula, least_squares
from meterdeck.models.moments import merge_moments, compute_grouped_moments
from meterdeck.operators.cleaning import clean_trips
from meterdeck.operators.deliveries import delivery_months
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.ranking import total_over
from meterdeck.schema import PICKUP_TIME, ROUTE_KEY
from meterdeck.sources.scratch import materialize, create_local_df

CORRECTION_KEYS = {
    "hour": ("hour_of_day",),
    "pickup": ROUTE_KEY[:1],
    "dropoff": ROUTE_KEY[1:],
    "route": ROUTE_KEY,
}

# Shrinkage priors: equivalent to adding this many trips, and squared miles, with zero residual to each category.
PRIOR_TRIPS = 30.0
PRIOR_SQUARED_MILES = 3000.0

# Clamp predicted durations, which could otherwise be extreme for distances outside the training range.
MIN_DURATION_MINS = 0.01
MAX_DURATION_MINS = 24 * 60.0


@dataclass(frozen=True)
class CategoryModel:
    """`corrections` has one row per category: its `level` in CORRECTION_KEYS, its keys, `offset` and `per_mile`."""

    formula: LinearFormula
    corrections: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column: the linear formula plus the matching category corrections."""
        predictions = df.withColumn("prediction", self.formula.predict())
        correction = F.coalesce(
            F.col("offset") + F.col("per_mile") * F.col("trip_distance"), F.lit(0.0)
        )
        for level, keys in CORRECTION_KEYS.items():
            level_corrections = self.corrections.where(F.col("level") == level).select(
                *keys, "offset", "per_mile"
            )
            joined = join_lookup(predictions, level_corrections, keys, "left")
            predictions = joined.select(
                *df.columns, (F.col("prediction") + correction).alias("prediction")
            )
        return predictions

    def save(self, path: str) -> None:
        """Save the formula's terms and the corrections as one Parquet table, overwriting any existing model."""
        terms = create_local_df(
            self.corrections.sparkSession, self.formula.terms(), TERM_SCHEMA
        )
        self.corrections.unionByName(terms, allowMissingColumns=True).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        model_df = spark.read.parquet(path)
        is_term = F.col("term").isNotNull()
        terms = dict(
            sorted(model_df.where(is_term).select("term", "coefficient").collect())
        )
        return cls(
            LinearFormula(terms.pop("intercept"), terms),
            model_df.where(~is_term).drop("term", "coefficient"),
        )


def _fit_correction(route_stats: DataFrame, level: str) -> DataFrame:
    """Add the per-category ridge fit of residuals on distance, and subtract it from the residual sums."""
    keys = CORRECTION_KEYS[level]
    trip_count = total_over("trips", *keys) + PRIOR_TRIPS
    squared_miles = total_over("squared_miles", *keys) + PRIOR_SQUARED_MILES
    miles, error, miles_error = (
        total_over(column, *keys) for column in ("miles", "error", "miles_error")
    )
    determinant = trip_count * squared_miles - miles * miles
    coefficients = F.struct(
        ((error * squared_miles - miles_error * miles) / determinant).alias("offset"),
        ((miles_error * trip_count - error * miles) / determinant).alias("per_mile"),
    )
    offset = F.col(f"{level}.offset")
    per_mile = F.col(f"{level}.per_mile")
    return route_stats.withColumn(level, coefficients).withColumns(
        {
            "error": F.col("error")
            - offset * F.col("trips")
            - per_mile * F.col("miles"),
            "miles_error": F.col("miles_error")
            - offset * F.col("miles")
            - per_mile * F.col("squared_miles"),
        }
    )


def _fit_location_corrections(route_stats: DataFrame) -> DataFrame:
    """Fit the corrections by pickup location, drop-off location and route, in that order."""
    corrections = []
    for level in ("pickup", "dropoff", "route"):
        route_stats = _fit_correction(route_stats, level)
        keys = [
            F.when(F.lit(key in CORRECTION_KEYS[level]), F.col(key)).alias(key)
            for key in ROUTE_KEY
        ]
        corrections.append(
            F.struct(
                F.lit(level).alias("level"),
                *keys,
                f"{level}.offset",
                f"{level}.per_mile",
            )
        )
    return route_stats.select(F.inline(F.array(*corrections))).dropDuplicates(
        ["level", *ROUTE_KEY]
    )


def fit_category_model(
    train: DataFrame, label: str, numeric_cols: Sequence[str]
) -> CategoryModel:
    """Regress `label` on `numeric_cols`, with corrections by hour, location and route."""
    moments_by_hour = compute_grouped_moments(
        train, [label, *sorted(numeric_cols)], "hour_of_day"
    )
    if not moments_by_hour:
        raise ValueError("There are no trips to train the model on")
    formula = least_squares(merge_moments(moments_by_hour.values()))
    offsets = [0.0] * 24
    for hour, moments in moments_by_hour.items():
        offsets[hour] = (
            formula.bias(moments) * moments.count / (moments.count + PRIOR_TRIPS)
        )

    miles = F.col("trip_distance")
    error = F.col(label) - formula.predict() - F.lit(offsets)[F.col("hour_of_day")]
    route_stats = train.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.sum(miles).alias("miles"),
        F.sum(miles * miles).alias("squared_miles"),
        F.sum(error).alias("error"),
        F.sum(miles * error).alias("miles_error"),
    )
    hour_corrections = create_local_df(
        train.sparkSession,
        [("hour", hour, offset, 0.0) for hour, offset in enumerate(offsets)],
        "level string, hour_of_day int, offset double, per_mile double",
    )
    return CategoryModel(
        formula,
        materialize(
            hour_corrections.unionByName(
                _fit_location_corrections(route_stats), allowMissingColumns=True
            )
        ),
    )


def fit_categorical_fare_model(train: DataFrame) -> CategoryModel:
    """Fit a fare model that captures effects a single linear formula cannot, such as flat airport fares."""
    return fit_category_model(
        train, LABEL, ["trip_distance", "trip_duration_mins", "passenger_count"]
    )


def _with_log_distance(df: DataFrame) -> DataFrame:
    """Add log and log1p distance features, which together model short trips being slower per mile than long ones."""
    miles = F.greatest("trip_distance", F.lit(0.01))
    return df.withColumns({"log_miles": F.log(miles), "log1p_miles": F.log1p(miles)})


def fit_duration_model(train: DataFrame) -> CategoryModel:
    """Fit a model of log duration, since congestion has a multiplicative effect on trip time."""
    df = _with_log_distance(train).withColumn(
        "log_minutes", F.log("trip_duration_mins")
    )
    return fit_category_model(df, "log_minutes", ["log_miles", "log1p_miles"])


def predict_durations(model: CategoryModel, df: DataFrame) -> DataFrame:
    """Add `predicted_mins` based on the pickup hour, pickup and drop-off locations, and distance."""
    predictions = model.predict(_with_log_distance(df))
    minutes = F.least(
        F.greatest(F.exp("prediction"), F.lit(MIN_DURATION_MINS)),
        F.lit(MAX_DURATION_MINS),
    )
    return predictions.select(*df.columns, minutes.alias("predicted_mins"))


def impute_durations(model: CategoryModel, requests: DataFrame) -> DataFrame:
    """Replace null, NaN or infinite `trip_duration_mins` in trip requests with the predicted duration."""
    input_duration = F.col("trip_duration_mins")
    predictions = predict_durations(
        model, requests.withColumn("hour_of_day", derived.hour_of_day("pickup_at"))
    )
    minutes = F.when(is_finite(input_duration), input_duration).otherwise(
        F.col("predicted_mins")
    )
    return predictions.withColumn("trip_duration_mins", minutes).select(
        *requests.columns
    )


def _backtest_latest_month(
    raw_trips: DataFrame,
    limits: Limits,
    fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
    prediction_col: str,
) -> DataFrame:
    """Predict the latest file month with clean trips from earlier months. Return no rows if either set is empty."""
    trips = clean_trips(raw_trips, limits)
    month = F.col("file_month")
    for test_month in reversed(delivery_months(raw_trips)):
        train = trips.where(month < test_month)
        test = trips.where(month == test_month)
        if not test.isEmpty() and not train.isEmpty():
            return fit_and_predict(train, test)
    return trips.where(F.lit(False)).withColumn(
        prediction_col, F.lit(None).cast("double")
    )


def backtest_latest_month_fares(
    raw_trips: DataFrame, model_path: str, limits: Limits = Limits()
) -> DataFrame:
    """Return actual and predicted fares for the latest file month, and save the model trained on earlier months."""

    def fit_and_predict(train: DataFrame, test: DataFrame) -> DataFrame:
        model = fit_categorical_fare_model(train)
        model.save(model_path)
        return model.predict(test)

    return _backtest_latest_month(
        raw_trips, limits, fit_and_predict, "prediction"
    ).select(*MODEL_COLUMNS, "prediction")


def backtest_latest_month_durations(
    raw_trips: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return actual and predicted durations for the latest file month, using a model trained on earlier months."""
    predictions = _backtest_latest_month(
        raw_trips,
        limits,
        lambda train, test: predict_durations(fit_duration_model(train), test),
        "predicted_mins",
    )
    return predictions.select(
        PICKUP_TIME, *ROUTE_KEY, "trip_distance", "trip_duration_mins", "predicted_mins"
    )
