"""Tests for publishing, quarantining and conforming raw trip data."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterdeck import Limits
from meterdeck.operators.deliveries import SchemaChange
from meterdeck.plans import publish
from meterdeck.plans.support import CountMismatchError
from meterdeck.sources.trips import read_processed_trips, write_processed_trips
from tests.building import MORNING, make_df, trip, write_file
from tests.comparing import column, get_file_mtimes

ROWS = [
    trip(),
    trip(MORNING.replace(hour=17), fare_amount=30),
    trip(seconds=0),
    trip(fare_amount=0),
]


@pytest.fixture
def raw_path(tmp_path):
    return write_file(tmp_path / "raw" / "trips.parquet", ROWS)


def stored(df, path):
    df.write.parquet(str(path))
    return str(path)


def list_hour_partitions(output_dir):
    return sorted(path.name for path in Path(output_dir).glob("hour_of_day=*"))


def test_publish_reports_stage_counts_and_logs_sample_rows(
    spark, raw_path, folder, caplog
):
    with caplog.at_level(logging.INFO, "meterdeck"):
        result = publish.publish_clean_trips(spark, raw_path, folder)
    assert (result.raw_rows, result.after_field_rules, result.clean_rows) == (4, 3, 2)
    assert result.column_names.endswith(
        "file_month,trip_duration_mins,speed_mph,hour_of_day"
    )
    assert list_hour_partitions(folder) == ["hour_of_day=17", "hour_of_day=8"]
    assert "2024-01-10 17:00:00" in caplog.text


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_republish_overwrites_all_partitions(
    spark, raw_path, folder, configure, overwrite_mode
):
    configure("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    publish.publish_clean_trips(spark, raw_path, folder)
    publish.publish_clean_trips(spark, raw_path, folder, Limits(max_fare=20))
    assert list_hour_partitions(folder) == ["hour_of_day=8"]


def test_publish_preserves_column_case_types_and_extra_columns(spark, tmp_path, folder):
    raw_df = (
        make_df(spark, ROWS)
        .drop("file_month")
        .withColumns(
            {
                "PULocationID": F.col("pulocationid").cast("int"),
                "toll_gate": F.lit("east"),
            }
        )
    )
    publish.publish_clean_trips(spark, stored(raw_df, tmp_path / "raw"), folder)
    assert read_processed_trips(spark, folder).dtypes[:-3] == raw_df.dtypes


def test_missing_column_fails_before_anything_is_written(
    spark, tmp_path, raw_path, folder
):
    publish.publish_clean_trips(spark, raw_path, folder)
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(ValueError, match="tip_amount"):
        publish.publish_clean_trips(
            spark,
            stored(make_df(spark, ROWS).drop("tip_amount"), tmp_path / "bad"),
            folder,
        )
    assert get_file_mtimes(folder) == mtimes_before


@pytest.mark.parametrize(
    "source, target", [("raw", "raw"), ("raw/*", "."), ("r*", "raw/trips.parquet")]
)
def test_rejects_output_path_overlapping_input(
    spark, tmp_path, raw_path, source, target
):
    with pytest.raises(ValueError, match="would change the input"):
        publish.publish_clean_trips(
            spark, str(tmp_path / source), str(tmp_path / target)
        )
    assert Path(raw_path).is_file()


def test_rejects_unrelated_directory_but_overwrites_extra_files_in_previous_output(
    spark, raw_path, folder
):
    notes_path = Path(folder, "trips", "notes.txt")
    publish.publish_clean_trips(spark, raw_path, str(notes_path.parent))
    notes_path.touch()
    with pytest.raises(ValueError, match="not the output of a job"):
        publish.publish_clean_trips(spark, raw_path, folder)
    assert notes_path.exists()
    publish.publish_clean_trips(spark, raw_path, str(notes_path.parent))
    assert not notes_path.exists()


def test_row_count_mismatch_after_write_fails_job(spark, raw_path, folder, monkeypatch):
    def lossy_write(df, *args):
        write_processed_trips(df.limit(1), *args)

    monkeypatch.setattr(publish, "write_processed_trips", lossy_write)
    with pytest.raises(CountMismatchError, match="clean_rows = 2, stored_rows = 1"):
        publish.publish_clean_trips(spark, raw_path, folder)


def test_rerun_overwrites_quarantine(spark, raw_path, folder):
    publish.quarantine_rejected_trips(spark, raw_path, folder, Limits(max_fare=1))
    assert column(
        publish.quarantine_rejected_trips(spark, raw_path, folder), "failed_rules"
    ) == ["duration", "fare"]


def test_conform_reports_schema_drift_and_widens_types(spark, tmp_path, folder):
    paths = {
        "old": stored(
            spark.sql("SELECT 1 AS riders, 'N' AS flag, 2.5D AS Fee"), tmp_path / "old"
        ),
        "new": stored(
            spark.sql("SELECT 1.5D AS riders, 3.5D AS fee, 7L AS gate"),
            tmp_path / "new",
        ),
    }
    assert publish.conform_trip_deliveries(spark, paths, folder) == [
        SchemaChange("new", "riders", "retyped", "int", "double"),
        SchemaChange("new", "flag", "missing", "string", None),
        SchemaChange("new", "gate", "new", None, "bigint"),
    ]
    assert sorted(spark.read.parquet(folder).collect()) == [
        ("new", 1.5, None, 3.5, 7),
        ("old", 1.0, "N", 2.5, None),
    ]


@pytest.mark.parametrize(
    "first, second", [("1L", "1.0D"), ("1L", "1.0F"), ("1", "'1'")]
)
def test_conform_rejects_lossy_type_widening(spark, tmp_path, folder, first, second):
    paths = {
        name: stored(spark.sql(f"SELECT {value} AS riders"), tmp_path / name)
        for name, value in [("old", first), ("new", second)]
    }
    with pytest.raises(ValueError, match="riders"):
        publish.conform_trip_deliveries(spark, paths, folder)
    assert not Path(folder).exists()
