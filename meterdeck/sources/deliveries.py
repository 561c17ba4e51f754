"""Index raw files by monthly delivery, without rescanning unchanged files indexed by earlier runs."""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions.clock import month_of
from meterdeck.operators.deliveries import union_with_schema_merge, widen_columns
from meterdeck.schema import TRIP_SCHEMA
from meterdeck.sources import files
from meterdeck.sources.journal import Journal
from meterdeck.sources.trips import scans_by_schema

_MONTH_FOLDER_PATTERN = "/([0-9]{4}/[0-9]{2})/[^/]+$"
_DECLARED_TYPES = dict(field.split() for field in TRIP_SCHEMA.split(","))


class DeliveryReader:
    """Reader for the monthly deliveries at a path or glob pattern, such as `raw/*/*`.

    A row's `file_month` identifies its delivery; files without that column derive it from their `yyyy/mm` folder.
    Each file version is scanned for its months once, and the results are cached under `job_folder`. If
    `requested_months` is given, files in other months' folders are not scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job_folder: str,
        requested_months: Collection[date] | None = None,
    ):
        self._spark, self._path = spark, path
        version = F.xxhash64("length", "modificationTime")
        file_listing = (
            spark.read.format("binaryFile")
            .load(path)
            .select(F.col("_metadata.file_path"), version)
            .collect()
        )
        versions = {
            unquote(file_path): version
            for file_path, version in sorted(file_listing)
            if _may_contain_months(file_path, requested_months)
        }

        journal = Journal(spark, files.join(job_folder, "_raw_files"))
        months_by_file = self._months_in(
            [file_path for file_path in versions if file_path not in journal.state]
        )
        for file_path in versions.keys() & journal.state.keys():
            if journal.state[file_path]["version"] != versions[file_path]:
                months_by_file |= self._months_after_change(file_path)
        if months_by_file:
            journal.append(
                journal.state
                | {
                    file_path: {
                        "version": versions[file_path],
                        "months": months_by_file[file_path],
                    }
                    for file_path in months_by_file
                }
            )
        self._files = defaultdict(list)
        for file_path in versions:
            for month in journal.state[file_path]["months"]:
                self._files[date.fromisoformat(month)].append(file_path)
        self.months: list[date] = sorted(self._files)

    def read(self, *months: date) -> DataFrame:
        """Read the given monthly deliveries with all source columns, widening known ones to their declared types."""
        months = sorted(month.replace(day=1) for month in months)
        if missing_months := [
            f"{month:%Y-%m}" for month in months if month not in self.months
        ]:
            raise ValueError(
                f"{self._path} holds no delivery for {', '.join(missing_months)}"
            )
        if not months:
            return self._spark.read.schema(TRIP_SCHEMA).parquet()
        file_paths = sorted(
            {file_path for month in months for file_path in self._files[month]}
        )
        scans = scans_by_schema(self._spark, self._path, file_paths)
        trips = widen_columns(
            union_with_schema_merge([_with_file_month(scan) for scan in scans]),
            _DECLARED_TYPES,
        )
        # The range predicate is pushed down to the scan, skipping other months' row groups in multi-month files.
        in_range = F.col("file_month").between(
            F.lit(months[0]), F.last_day(F.lit(months[-1]))
        )
        return trips.where(in_range & month_of("file_month").isin(months))

    def _months_in(self, file_paths: Sequence[str]) -> dict[str, list[str]]:
        months_by_file = {file_path: [] for file_path in file_paths}
        for scan in (
            scans_by_schema(self._spark, self._path, file_paths) if file_paths else ()
        ):
            month_col = month_of("file_month").cast("string")
            for file_path, month in (
                _with_file_month(scan)
                .select("_metadata.file_path", month_col)
                .distinct()
                .collect()
            ):
                if month is None:
                    raise ValueError(
                        f"{unquote(file_path)} has no file_month and does not lie in a yyyy/mm folder"
                    )
                months_by_file[unquote(file_path)].append(month)
        return months_by_file

    def _months_after_change(self, file_path: str) -> dict[str, list[str]]:
        """Rescan a modified file. If unreadable, it keeps its cached months, so only jobs that need them fail."""
        try:
            return self._months_in([file_path])
        except Py4JJavaError:
            logging.getLogger("meterdeck").warning(
                "%s has changed and cannot be read", file_path
            )
            return {}


def _may_contain_months(file_path: str, months: Collection[date] | None) -> bool:
    folder_match = re.search(_MONTH_FOLDER_PATTERN, file_path)
    return (
        months is None
        or folder_match is None
        or folder_match[1] in {f"{month:%Y/%m}" for month in months}
    )


def _with_file_month(scan: DataFrame) -> DataFrame:
    folder_month = F.try_to_date(
        F.regexp_extract("_metadata.file_path", _MONTH_FOLDER_PATTERN, 1), "yyyy/MM"
    )
    if "file_month" not in map(str.lower, scan.columns):
        return scan.withColumn("file_month", folder_month)
    if any(
        re.search(_MONTH_FOLDER_PATTERN, file_path) for file_path in scan.inputFiles()
    ):
        return scan.withColumn("file_month", F.coalesce("file_month", folder_month))
    return scan
