"""Fare model monitoring: compare predictions for planned trips with the fares actually charged."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.models.fare import score_requests
from meterdeck.operators.totals import sum_exprs
from meterdeck.schema import CHARGED_FARE_SCHEMA, FARE_REQUEST_SCHEMA
from meterdeck.session import clone_session
from meterdeck.sources.scratch import materialize
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming.feed import FileStreamSource
from meterdeck.streaming.ingest import load_pinned_model

_COUNTS = ("request_count", "scored_count", "charged_count", "measured_count")


def monitor_fare_model(
    spark: SparkSession,
    feed: FileStreamSource,
    charges_path: str,
    folder: str,
    model_path: str,
    max_fare: float = 500,
) -> None:
    """Join incoming requests to their charges and track prediction errors per pickup date.

    Either side may arrive arbitrarily late, so the stream-stream join has no watermark and its state grows with the
    requests; for many millions of them, use Spark's RocksDB state store. Charges are deduplicated by request id, and
    only those above 0 and below `max_fare` count towards the error metrics.
    """
    table = feed.table(spark, folder, "pickup_date")
    # Every partition commits five state stores in every batch, so use only one partition per core.
    session = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    )
    model = load_pinned_model(spark, feed, model_path)
    pickup_date = F.to_date("pickup_at").alias("pickup_date")
    scored = score_requests(
        model, feed.read(session, FARE_REQUEST_SCHEMA), pickup_date
    ).drop("hour_of_day", "status")
    charges = (
        replace(feed, path=charges_path)
        .read(session, CHARGED_FARE_SCHEMA)
        .select("request_id", "charged_fare")
    )
    matches = scored.join(
        charges.dropDuplicates(["request_id"]), "request_id"
    ).withColumn("is_match", F.lit(True))
    events = scored.withColumn("is_match", F.lit(False)).unionByName(
        matches, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(_daily_totals(batch_df, max_fare))
        table.merge(
            totals,
            lambda df: df.groupBy("pickup_date").agg(*sum_exprs(*totals.columns[1:])),
            batch_id,
        )

    feed.for_each_batch(folder, events, process_batch)


def _daily_totals(events: DataFrame, max_fare: float) -> DataFrame:
    is_match = F.col("is_match")
    charged = F.col("charged_fare")
    prediction = F.col("prediction")
    is_measured = prediction.isNotNull() & (charged > 0) & (charged < max_fare)
    count_conditions = (
        ~is_match,
        ~is_match & prediction.isNotNull(),
        is_match,
        is_measured,
    )
    error = F.abs(charged - prediction)
    sum_inputs = {
        "charged_sum": charged,
        "prediction_sum": prediction,
        "error_sum": error,
        "square_sum": error * error,
    }
    return events.groupBy("pickup_date").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in zip(_COUNTS, count_conditions)
        ],
        *[
            F.sum(F.when(is_measured, value)).alias(name)
            for name, value in sum_inputs.items()
        ],
    )


def read_model_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts, average charged and predicted fares, MAE and RMSE per pickup date."""
    measured_count = F.nullif("measured_count", F.lit(0))
    totals = VersionedTable(spark, folder).read()
    return totals.select(
        "pickup_date",
        *_COUNTS,
        (F.col("charged_sum") / measured_count).alias("avg_charged"),
        (F.col("prediction_sum") / measured_count).alias("avg_prediction"),
        (F.col("error_sum") / measured_count).alias("mae"),
        F.sqrt(F.col("square_sum") / measured_count).alias("rmse"),
    )
