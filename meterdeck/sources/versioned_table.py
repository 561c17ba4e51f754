"""A versioned Parquet table with atomic commits for merges and streaming writes."""

import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterdeck.functions.clock import month_of
from meterdeck.operators.skew import SizeStats, repartition_for_write, collect_key_sizes
from meterdeck.sources import files
from meterdeck.sources.journal import Journal

# Partition value for rows with a null date.
NULL_DATE_PARTITION = date(1900, 1, 1)
MAX_FOLDERS_PER_PERIOD = 200
RETAINED_VERSIONS = 20
_PERIOD_TRUNCATORS = {"month": month_of, "day": F.to_date}


class VersionedTable:
    """A Parquet table with one folder per write and partition, and a journal that tracks the active folders.

    A plain Parquet folder cannot be overwritten while it is being read, and an interrupted write loses rows.
    Here every change writes new folders and then commits a single journal entry, so it is atomic, and
    unaffected partitions are neither read nor rewritten.

    A new table is partitioned on the date or timestamp `time_column` by `period` ("month" or "day"); without it
    there is a single partition. A write with a streaming `batch_id` is skipped if that batch is already committed.

    Folders written by this instance are deleted `kept_versions` commits after being superseded, which gives readers
    time to finish. Folders from earlier runs are never deleted; `superseded_folders` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_column: str | None = None,
        period: str = "month",
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, files.join(folder, "_journal"))
        self._time_column = self._journal.state.get("month_column", time_column)
        self._period = (
            self._journal.state.get("period", "month") if self.exists else period
        )
        self._kept_versions = kept_versions
        # Maps each folder written by this instance to the last version in which it was active.
        self._own_folders: dict[str, int] = {}

    @property
    def exists(self) -> bool:
        return bool(self._journal.state)

    @property
    def notes(self) -> dict:
        """Custom metadata that writers committed atomically with their data."""
        return self._journal.state.get("notes", {})

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._journal.state.get(
            "batch_id", -1
        )

    def periods(self) -> set[str]:
        return set(self._writes())

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` maps to, each identified by its start date, e.g. `2024-03-01`."""
        periods_df = df.select(self._first_day().alias("period")).distinct()
        return {
            period
            for (period,) in periods_df.select(F.col("period").cast("string")).collect()
        }

    def period_sizes(self, df: DataFrame) -> dict[str, SizeStats]:
        """Return the partitions that `df` maps to, with the size statistics for `gathered`, in a single scan."""
        return collect_key_sizes(df, self._first_day())

    def folders(self, periods: Collection[str] | None = None) -> list[str]:
        """Return the active folders of the given partitions, or of all partitions by default."""
        return [
            files.join(self._folder, write_id, f"{self._partition}={period}")
            for period, write_ids in self._writes().items()
            if periods is None or period in periods
            for write_id in write_ids
        ]

    def superseded_folders(self) -> list[str]:
        """Return the inactive folders, which a retention policy can delete while no job is writing."""
        all_folders = {
            files.join(self._folder, write_id, f"{self._partition}={period}")
            for write_id in files.list_names(self._spark, self._folder)
            for period in self._periods_in(write_id)
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        schema = StructType.fromJson(self._journal.state["schema"])
        return self._spark.read.schema(schema).parquet(*self.folders(periods))

    def append(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Append `df`, then compact partitions with too many folders so that a stream can run indefinitely."""
        self.replace(df, (), batch_id, notes)
        self.compact(MAX_FOLDERS_PER_PERIOD)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying `merge_fn` to the union of their rows and `updates`."""
        periods = self.periods_of(updates) if self.exists else ()
        combined_df = (
            updates.unionByName(self.read(periods)) if self.exists else updates
        )
        self.replace(merge_fn(combined_df), periods, batch_id)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`. New columns are null in other partitions."""
        if self.has_batch(batch_id):
            return
        retained_periods = self.periods() - set(periods) if periods is not None else ()
        if retained_periods and not set(self.read(()).dtypes) <= set(df.dtypes):
            raise ValueError(
                f"The new rows' columns or types differ from those stored in {self._folder}"
            )
        write_id = f"write-{self._journal.position + 1}-{uuid.uuid4().hex}"
        write_path = files.join(self._folder, write_id)
        df.withColumn(self._partition, self._first_day()).write.partitionBy(
            self._partition
        ).parquet(write_path)

        writes_by_period = {
            period: self._writes()[period] for period in retained_periods
        }
        for period in self._periods_in(write_id):
            writes_by_period[period] = [*writes_by_period.get(period, []), write_id]
        state = {
            "schema": df.schema.jsonValue(),
            "month_column": self._time_column,
            "period": self._period,
            "writes": writes_by_period,
            "notes": self.notes | (notes or {}),
        }
        if batch_id is not None:
            state["batch_id"] = batch_id
        self._journal.append(self._journal.state | state)
        self._expire_own_folders(write_path)

    def gathered(
        self,
        df: DataFrame,
        sized_by: DataFrame | None = None,
        sizes: Collection[SizeStats] | None = None,
    ) -> DataFrame:
        """Repartition `df` by period so that a write produces a few large files rather than one per task.

        Rows are first counted per period, using `sized_by` if given: a cheaper DataFrame that `df` was derived from.
        Pass precomputed `sizes` to skip the count.
        """
        return repartition_for_write(
            df, self._first_day(), sized_by=sized_by, sizes=sizes
        )

    def compact(self, max_folders: int = 1) -> set[str]:
        """Compact each partition that spans more than `max_folders` folders, and return those partitions."""
        fragmented = {
            period
            for period, write_ids in self._writes().items()
            if len(write_ids) > max_folders
        }
        if fragmented:
            self.replace(self.gathered(self.read(fragmented)), fragmented)
        return fragmented

    def _expire_own_folders(self, latest_write_path: str) -> None:
        version = self._journal.position
        for folder in self.folders():
            if folder in self._own_folders or folder.startswith(latest_write_path):
                self._own_folders[folder] = version
        for folder, last_active_version in list(self._own_folders.items()):
            if version - last_active_version > max(self._kept_versions, 0):
                file_system, path = files.get_fs_and_path(self._spark, folder)
                file_system.delete(path, True)
                del self._own_folders[folder]

    @property
    def _partition(self) -> str:
        return f"_{self._period}"

    def _periods_in(self, write_id: str) -> list[str]:
        names = files.list_names(self._spark, files.join(self._folder, write_id))
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{self._partition}=")
        ]

    def _writes(self) -> dict[str, list[str]]:
        return self._journal.state.get("writes", {})

    def _first_day(self) -> Column:
        if self._time_column is None:
            return F.lit(NULL_DATE_PARTITION)
        return F.coalesce(
            _PERIOD_TRUNCATORS[self._period](self._time_column),
            F.lit(NULL_DATE_PARTITION),
        )
