"""Jobs that train, tune and apply the fare and duration models."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from meterdeck.models import categorical, evaluation, fare
from meterdeck.models.fare import FareSettings
from meterdeck.models.linear import elastic_net
from meterdeck.models.moments import merge_moments
from meterdeck.plans.support import log, show
from meterdeck.sources import files
from meterdeck.sources.scratch import create_local_df
from meterdeck.sources.trips import read_processed_trips


@dataclass(frozen=True)
class TrainingReport:
    """Row counts, test set metrics and fitted parameters of a training run."""

    loaded_rows: int
    model_rows: int
    train_rows: int
    test_rows: int
    rmse: float | None
    mae: float | None
    r2: float | None
    intercept: float
    coefficients: dict[str, float]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with a `coef_<feature>` column per coefficient."""
        values = asdict(self)
        values |= {
            f"coef_{name}": value for name, value in values.pop("coefficients").items()
        }
        schema = ", ".join(
            f"{name} {'bigint' if name.endswith('_rows') else 'double'}"
            for name in values
        )
        return create_local_df(spark, [list(values.values())], schema)


def train(
    trips: DataFrame, model_path: str, settings: FareSettings = FareSettings()
) -> TrainingReport:
    """Split clean trips, fit the fare model on the training set, evaluate it on the test set and save it."""
    split = fare.split_model_rows(trips, settings)
    model = fare.fit_training_split(split, settings)

    predictions = fare.predict_fares(model, split.part("test"))
    metrics = evaluation.regression_metrics(predictions, label=settings.label).first()
    use_sample_cols = (
        set(evaluation.SAMPLE_COLUMNS) <= set(predictions.columns)
        and settings.label == fare.LABEL
    )
    show(
        "Test trips and predictions",
        (
            predictions.select(*evaluation.SAMPLE_COLUMNS)
            if use_sample_cols
            else predictions
        ),
        10,
    )

    formula = fare.extract_fare_formula(model)
    report = TrainingReport(
        **fare.model_row_counts(trips, split),
        rmse=metrics.rmse,
        mae=metrics.mae,
        r2=metrics.r2,
        intercept=formula.intercept,
        coefficients=dict(formula.coefficients),
    )
    fare.save_fare_model(model, model_path)
    log.info("Saved the fare model to %s: %s", model_path, report)
    return report


def train_fare_model(
    spark: SparkSession,
    trip_folder: str,
    model_path: str,
    settings: FareSettings = FareSettings(),
) -> TrainingReport:
    """Split the published trips, fit the fare model, evaluate it on the test set and save it."""
    files.require_replaceable(spark, model_path, trip_folder)
    return train(read_processed_trips(spark, trip_folder), model_path, settings)


def tune(
    trips: DataFrame,
    model_path: str,
    folds: int = 5,
    settings: FareSettings = FareSettings(),
) -> DataFrame:
    """Cross-validate a regularisation grid, refit the best model on all trips and save it. All fits converge."""
    fold_moments = evaluation.fold_moments(trips, folds, settings.seed)
    trials = evaluation.cross_validate(fold_moments)
    best = trials[0]
    total_moments = merge_moments(fold_moments)

    best_settings = replace(settings, strength=best.strength, l1_share=best.l1_share)
    fare.save_fare_model(
        fare.model_from_formula(
            elastic_net(total_moments, best.strength, best.l1_share), best_settings
        ),
        model_path,
    )
    log.info("Saved the fare model with %s to %s", best_settings, model_path)
    return create_local_df(
        trips.sparkSession,
        [
            (
                trial.strength,
                trial.l1_share,
                total_moments.count,
                trial.cv_rmse,
                trial is best,
            )
            for trial in trials
        ],
        "strength double, l1_share double, model_rows bigint, cv_rmse double, is_best boolean",
    )


def tune_fare_model(
    spark: SparkSession,
    trip_folder: str,
    model_path: str,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Tune the fare model's regularisation by cross-validation on the published trips, and save the best model."""
    files.require_replaceable(spark, model_path, trip_folder)
    return tune(
        read_processed_trips(spark, trip_folder),
        model_path,
        folds,
        FareSettings(seed=seed),
    )


def train_duration_model(
    spark: SparkSession, trip_folder: str, duration_model_path: str
) -> None:
    """Fit the duration model on the published trips, using features known at pickup, and save it."""
    files.require_replaceable(spark, duration_model_path, trip_folder)
    categorical.fit_duration_model(read_processed_trips(spark, trip_folder)).save(
        duration_model_path
    )


def score_fare_requests(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    folder: str,
    duration_model_path: str | None = None,
) -> DataFrame:
    """Score fare requests with a saved model, overwrite `folder` with the result and read it back.

    If a duration model is given, missing durations are imputed before scoring.
    """
    files.require_replaceable(
        spark, folder, *filter(None, [model_path, requests_path, duration_model_path])
    )
    requests = spark.read.parquet(requests_path)
    if duration_model_path:
        requests = categorical.impute_durations(
            categorical.CategoryModel.load(spark, duration_model_path), requests
        )
    scored_df = fare.score_requests(fare.load_fare_model(spark, model_path), requests)
    scored_df.write.parquet(folder, mode="overwrite")
    return spark.read.schema(scored_df.schema).parquet(folder)
