"""Streaming ingestion jobs that clean, deduplicate, upsert or score records.

These jobs accept arbitrarily late records, so their state grows with the data. They keep it in their
Parquet output, partitioned by pickup date, rather than in the executors' state stores, and each batch
reads only the partitions it affects.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions.rules import Limits
from meterdeck.models.fare import load_fare_model, save_fare_model, score_requests
from meterdeck.operators import skew
from meterdeck.operators.candidates import filter_candidates
from meterdeck.operators.joins import join_null_safe
from meterdeck.operators.resends import get_latest_records
from meterdeck.schema import (
    FARE_REQUEST_SCHEMA,
    PICKUP_TIME,
    RESENT_TRIP_SCHEMA,
    TRIP_KEY,
    TRIP_SCHEMA,
)
from meterdeck.session import MAX_OPEN_FILES, MAX_SCAN_BYTES, clone_session
from meterdeck.sources import files
from meterdeck.sources.journal import Journal
from meterdeck.sources.scratch import materialize
from meterdeck.sources.versioned_table import VersionedTable
from meterdeck.streaming.feed import FileStreamSource

VERSION_COLUMNS = (
    "record_id",
    "received_at",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "remark",
)
ROW_GROUP_BYTES = 16 * 1024 * 1024


def append_clean_trips(
    spark: SparkSession, feed: FileStreamSource, folder: str, limits: Limits = Limits()
) -> None:
    """Clean incoming trips and append them exactly once to a folder partitioned by hour.

    Each task keeps one open writer per hour, which avoids buffering its trips to sort them by hour.
    """
    session = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )
    # Each open file buffers one row group, so this bounds task memory regardless of input size.
    session.conf.set("parquet.block.size", ROW_GROUP_BYTES)
    feed.append_to(folder, feed.read_clean_trips(session, limits), "hour_of_day")


def _deduplicate_batch(
    batch_df: DataFrame,
    seen_table: VersionedTable,
    keys: Sequence[str],
    dates: Collection[str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the batch's distinct rows whose `keys` are not in `seen_table`.

    Duplicates share a pickup date, so only the batch's partitions are read, and only candidate duplicates in them
    are shuffled. The batch's `dates` and `n_rows` each cost a scan unless provided.
    """
    if not seen_table.exists:
        return batch_df.distinct()
    candidates = filter_candidates(
        seen_table.read(seen_table.periods_of(batch_df) if dates is None else dates),
        batch_df,
        keys,
        n_rows,
    )
    return join_null_safe(batch_df.distinct(), candidates, keys, "left_anti")


def append_distinct_trips(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> None:
    """Append the first occurrence of each raw record, deduplicating across deliveries.

    The number of read, join and write tasks scales with the batch, so task size stays bounded.
    """
    session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(MAX_SCAN_BYTES)}
    )
    table = feed.table(session, folder, PICKUP_TIME, "day")
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every scan of a batch rereads all its columns, so count by date once and reuse the result below.
        sizes_by_date = table.period_sizes(batch_df)
        n_rows = sum(size.n_rows for size in sizes_by_date.values())
        n_partitions = max(min_partitions, math.ceil(n_rows / skew.MAX_ROWS_PER_TASK))
        batch_df.sparkSession.conf.set("spark.sql.shuffle.partitions", n_partitions)
        new_df = _deduplicate_batch(
            batch_df, table, batch_df.columns, sizes_by_date, n_rows
        )
        table.append(table.gathered(new_df, sizes=sizes_by_date.values()), batch_id)

    feed.for_each_batch(
        folder, feed.read(session, TRIP_SCHEMA).drop("file_month"), process_batch
    )


def upsert_resent_trips(
    spark: SparkSession, feed: FileStreamSource, folder: str
) -> None:
    """Upsert each resent trip's latest record and its `versions` count, regardless of arrival order."""
    latest_table = feed.table(spark, folder, PICKUP_TIME, "day")
    seen_table = feed.table(
        spark, files.join(folder, "_seen_records"), PICKUP_TIME, "day"
    )

    def keep_latest(records: DataFrame) -> DataFrame:
        return latest_table.gathered(
            get_latest_records(records, versions=F.sum("versions")), records
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_deduplicate_batch(batch_df, seen_table, ["record_id"]))
        updates = new_df.withColumn("versions", F.lit(1).cast("long"))
        latest_table.merge(updates, keep_latest, batch_id)
        # Mark records as seen last so that a failure between the two writes loses no data.
        seen_table.append(
            seen_table.gathered(new_df.select("record_id", PICKUP_TIME)), batch_id
        )

    feed.for_each_batch(
        folder,
        feed.read(spark, RESENT_TRIP_SCHEMA).select(*TRIP_KEY, *VERSION_COLUMNS),
        process_batch,
    )


def load_pinned_model(
    spark: SparkSession, feed: FileStreamSource, model_path: str
) -> PipelineModel:
    """Load the stream's model snapshot, which is copied into the checkpoint folder on the first run."""
    pinned_path = files.join(feed.checkpoint, "fare_model")
    Journal(spark, files.join(feed.checkpoint, "fare_model_journal")).run_once(
        {}, lambda: save_fare_model(load_fare_model(spark, model_path), pinned_path)
    )
    return load_fare_model(spark, pinned_path)


def append_scored_requests(
    spark: SparkSession, feed: FileStreamSource, folder: str, model_path: str
) -> None:
    """Score incoming fare requests and append them exactly once to `folder`.

    A restart uses the same model, even if the one at `model_path` has since been retrained.
    """
    feed.append_to(
        folder,
        score_requests(
            load_pinned_model(spark, feed, model_path),
            feed.read(spark, FARE_REQUEST_SCHEMA),
        ),
    )
