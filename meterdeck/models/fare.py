"""Input preparation, training, persistence and scoring for the linear fare model, a standard MLlib pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions import derived
from meterdeck.functions.numeric import is_finite
from meterdeck.functions.rules import all_of
from meterdeck.models.linear import LinearFormula
from meterdeck.models.moments import Moments
from meterdeck.models.split import Split, train_test_split
from meterdeck.sources.scratch import create_local_df

LABEL = "fare_amount"
FEATURES = (
    "trip_distance",
    "hour_of_day",
    "pulocationid",
    "dolocationid",
    "trip_duration_mins",
    "passenger_count",
)
MODEL_COLUMNS = (LABEL, *FEATURES)
TERM_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class FareSettings:
    """Settings for the train/test split, the elastic net hyperparameters and the model columns.

    The `key` columns determine the split and are passed through to the predictions.
    """

    seed: int = 42
    train_share: float = 0.8
    strength: float = 0.1
    l1_share: float = 0.8
    max_iterations: int = 10
    label: str = LABEL
    features: Sequence[str] = FEATURES
    key: Sequence[str] = ()


def prepare_model_input(
    trips: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_cols`, the label and the features from trips whose label and features are all finite."""
    valid_trips = trips.where(
        all_of(is_finite(F.col(name)) for name in (label, *features))
    )
    return valid_trips.select(*dict.fromkeys([*passthrough_cols, label, *features]))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a `features` column holding the given columns as an array of doubles."""
    return df.withColumn(
        "features", F.array(*[F.col(name).cast("double") for name in features])
    )


def split_model_rows(
    trips: DataFrame, settings: FareSettings = FareSettings()
) -> Split:
    """Prepare the model input and split it into `train` and `test` sets."""
    model_input = prepare_model_input(
        trips, settings.label, settings.features, settings.key
    )
    moment_cols = (settings.label, *settings.features)
    return train_test_split(
        model_input, settings.train_share, settings.seed, settings.key, moment_cols
    )


def model_row_counts(trips: DataFrame, split: Split) -> dict[str, int]:
    """Return row counts for the loaded trips, the valid model input, and the train and test sets."""
    train_rows = split.size("train")
    test_rows = split.size("test")
    return {
        "loaded_rows": trips.count(),
        "model_rows": train_rows + test_rows,
        "train_rows": train_rows,
        "test_rows": test_rows,
    }


def build_fare_pipeline(settings: FareSettings = FareSettings()) -> Pipeline:
    """Build the MLlib pipeline that assembles the feature vector and fits the elastic net."""
    regression = LinearRegression(
        labelCol=settings.label,
        maxIter=settings.max_iterations,
        regParam=settings.strength,
        elasticNetParam=settings.l1_share,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(settings.features), outputCol="features"),
            regression,
        ]
    )


def model_from_formula(
    formula: LinearFormula, settings: FareSettings = FareSettings()
) -> PipelineModel:
    """Build a `PipelineModel` from `formula`. It can be saved like a fitted model but has no training summary."""
    assembler, regression = build_fare_pipeline(settings).getStages()
    coefficients = DenseVector(
        [formula.coefficients[name] for name in settings.features]
    )
    # PySpark cannot construct a model from existing coefficients, so call the JVM constructor.
    java_model = regression._new_java_obj(
        "org.apache.spark.ml.regression.LinearRegressionModel",
        regression.uid,
        coefficients,
        float(formula.intercept),
    )
    return PipelineModel(
        [assembler, regression._copyValues(LinearRegressionModel(java_model))]
    )


def fit_from_moments(
    spark: SparkSession,
    moments: Moments | None,
    settings: FareSettings = FareSettings(),
) -> PipelineModel:
    """Fit the model that MLlib would produce from the rows summarized by `moments`.

    MLlib's solver depends only on the means and covariances of the data, but computing them takes two
    passes that build a vector per row. Fitting on fourteen synthetic rows with the same means and
    covariances, two along each principal axis, gives the same formula. MLlib's training summary is
    discarded because it would describe the synthetic rows.
    """
    if moments is None:
        raise ValueError("There are no trips to train the fare model on")
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    offsets = (
        eigenvectors * np.sqrt(len(eigenvalues) * np.maximum(eigenvalues, 0))
    ).T * moments.deviation
    synthetic_rows = moments.mean + np.vstack([offsets, -offsets])
    # MLlib detects a constant feature only if its computed variance is exactly zero.
    synthetic_rows[:, 1:] *= moments.deviation[1:] > 0
    schema = ", ".join(f"{name} double" for name in moments.columns)
    model = fit_fare_model(
        create_local_df(spark, synthetic_rows.tolist(), schema).coalesce(1), settings
    )
    return model_from_formula(extract_fare_formula(model), settings)


def fit_fare_model(
    train: DataFrame, settings: FareSettings = FareSettings()
) -> PipelineModel:
    """Fit the elastic net with standardization and an intercept. The model includes MLlib's training summary."""
    return build_fare_pipeline(settings).fit(train)


def fit_training_split(
    split: Split, settings: FareSettings = FareSettings()
) -> PipelineModel:
    """Fit the same formula as `fit_fare_model` from the training set's moments, without rescanning its rows."""
    return fit_from_moments(
        split.rows.sparkSession, split.moments.get("train"), settings
    )


def save_fare_model(model: PipelineModel, path: str) -> None:
    """Save the model, including its feature order, overwriting any existing model."""
    model.write().overwrite().save(path)


def load_fare_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def extract_fare_formula(model: PipelineModel) -> LinearFormula:
    """Return the model's intercept and coefficients on the original feature scale."""
    assembler, regression = model.stages
    coefficients = regression.coefficients.toArray().tolist()
    return LinearFormula(
        regression.intercept, dict(zip(assembler.getInputCols(), coefficients))
    )


def model_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the coefficients as a DataFrame, with one row for the intercept and one per feature."""
    return create_local_df(spark, extract_fare_formula(model).terms(), TERM_SCHEMA)


def predict_fares(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `prediction` as `model.transform` would, without rounding or clamping. It is null if any feature is null."""
    assembler, regression = model.stages
    # MLlib's floating-point rounding is CPU-dependent, so a column expression could differ from it in the last bit.
    assembled = assembler.transform(
        df, {assembler.handleInvalid: "keep", assembler.outputCol: "_features"}
    )
    scored = regression.transform(
        assembled,
        {regression.featuresCol: "_features", regression.predictionCol: "_score"},
    )
    is_complete = all_of(F.col(name).isNotNull() for name in assembler.getInputCols())
    return scored.withColumn("prediction", F.when(is_complete, F.col("_score"))).drop(
        "_features", "_score"
    )


def holdout_predictions(
    trips: DataFrame, settings: FareSettings = FareSettings()
) -> DataFrame:
    """Fit on the training set and return every model input row with its `split_name` and `prediction`."""
    split = split_model_rows(trips, settings)
    if not split.moments:
        return split.rows.withColumn("prediction", F.lit(None).cast("double"))
    return predict_fares(fit_training_split(split, settings), split.rows)


def score_requests(
    model: PipelineModel, requests: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Score batch or streaming trip requests. Those with a null or non-finite feature are marked `incomplete`."""
    formula = extract_fare_formula(model)
    is_complete = all_of(is_finite(F.col(name)) for name in formula.coefficients)
    return requests.withColumn("hour_of_day", derived.hour_of_day("pickup_at")).select(
        "request_id",
        "hour_of_day",
        F.when(is_complete, "scored").otherwise("incomplete").alias("status"),
        F.when(is_complete, formula.predict()).alias("prediction"),
        *passthrough_cols,
    )
