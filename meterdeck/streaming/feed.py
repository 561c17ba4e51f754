"""File source and checkpoint configuration for streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import clean_trips
from meterdeck.schema import TRIP_SCHEMA
from meterdeck.sources import files
from meterdeck.sources.journal import Journal
from meterdeck.sources.versioned_table import RETAINED_VERSIONS, VersionedTable


@dataclass(frozen=True)
class FileStreamSource:
    """An input path for Parquet files and the checkpoint location of the single job that reads it.

    With a trigger `interval`, such as "1 minute", the job runs continuously. Without one, it processes the
    new files and returns. A job's output is bound to its checkpoint: reset both or neither.

    Spark tracks processed file names for `max_file_age`, and ignores any file whose modification time lags the
    newest by more than that. The default ignores no files; a stream that ingests millions of files should set
    it to the longest expected delay, such as "30d". Superseded output stays readable for `kept_versions`
    further commits.
    """

    path: str
    checkpoint: str
    max_files_per_batch: int | None = None
    interval: str | None = None
    max_file_age: str = "36500d"
    kept_versions: int = RETAINED_VERSIONS

    def table(
        self,
        spark: SparkSession,
        folder: str,
        time_column: str | None = None,
        period: str = "month",
    ) -> VersionedTable:
        """Return a versioned table for the job's output or state."""
        return VersionedTable(spark, folder, time_column, period, self.kept_versions)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("maxFileAge", self.max_file_age)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The file source requires a directory or a glob, so match a single file with a glob.
        folder, _, name = files.qualify_path(spark, self.path).rpartition("/")
        return reader.parquet(files.join(folder, "{" + name + "}"))

    def read_clean_trips(self, spark: SparkSession, limits: Limits) -> DataFrame:
        return clean_trips(self.read(spark, TRIP_SCHEMA), limits)

    def append_to(self, folder: str, df: DataFrame, *partition_by: str) -> None:
        """Append `df` to a Parquet folder, with exactly-once semantics for Spark readers."""
        self._claim(df.sparkSession, folder)
        self._run(
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", folder)
        )

    def for_each_batch(
        self,
        folder: str,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `batch_fn(batch_df, batch_id)` to write each batch to `folder`. A restart may replay the last batch."""
        self._claim(df.sparkSession, folder)
        self._run(df.writeStream.outputMode(output_mode).foreachBatch(batch_fn))

    def _claim(self, spark: SparkSession, folder: str) -> None:
        """Bind `folder` to this checkpoint. Another would reuse batch ids, so its batches would look like replays."""
        token = Journal(spark, files.join(self.checkpoint, "token")).run_once(
            {}, lambda: {"id": uuid.uuid4().hex}
        )
        if (
            Journal(spark, files.join(folder, "_token")).run_once({}, lambda: token)
            != token
        ):
            raise ValueError(
                f"{folder} belongs to another checkpoint; start the stream in a new folder"
            )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
