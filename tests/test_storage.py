"""Tests for the versioned tables, journals and checkpoints that make jobs resumable."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from meterdeck.plans.upserts import compact_table
from meterdeck.schema import PICKUP_TIME
from meterdeck.sources import versioned_table
from meterdeck.sources.journal import Journal
from meterdeck.sources.scratch import checkpoint_root, materialize, scratch_folder
from meterdeck.sources.versioned_table import VersionedTable
from tests.building import make_df, trip
from tests.comparing import column, get_file_mtimes


@pytest.fixture
def table(spark, folder):
    rows = [
        trip(vendorid=1),
        trip(datetime(2024, 2, 1), vendorid=2),
        trip(vendorid=3, tpep_pickup_datetime=None),
    ]
    trips_table = VersionedTable(spark, folder, PICKUP_TIME)
    trips_table.append(make_df(spark, rows), batch_id=0)
    return trips_table


def test_replacing_partition_does_not_affect_other_partitions_or_existing_readers(
    spark, table
):
    snapshot_df = table.read()
    table.replace(make_df(spark, [trip(vendorid=4)]), ["2024-01-01"])
    assert column(table.read(), "vendorid") == [2, 3, 4]
    assert column(snapshot_df, "vendorid") == [1, 2, 3]


def test_merge_reads_only_affected_partitions(spark, table):
    table.merge(
        make_df(spark, [trip(vendorid=5, tpep_pickup_datetime=None)]),
        lambda df: df.where("vendorid > 3"),
    )
    assert column(table.read(), "vendorid") == [1, 2, 5]


def test_batch_append_is_idempotent_across_restarts(spark, table, folder):
    for _ in range(2):
        VersionedTable(spark, folder).append(
            make_df(spark, [trip(vendorid=4)]), batch_id=1
        )
    assert column(VersionedTable(spark, folder).read(), "vendorid") == [1, 2, 3, 4]


def test_compaction_preserves_rows_and_batch_progress_and_returns_superseded_folders(
    spark, table, folder
):
    table.append(make_df(spark, [trip(vendorid=4)]), batch_id=1)
    january_folders = table.folders(["2024-01-01"])
    assert compact_table(spark, folder) == january_folders

    compacted_table = VersionedTable(spark, folder)
    assert len(compacted_table.folders()) == 3
    assert compacted_table.has_batch(1)
    assert column(compacted_table.read(), "vendorid") == [1, 2, 3, 4]


def test_appends_keep_folder_count_per_partition_bounded(spark, table, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_FOLDERS_PER_PERIOD", 2)
    for batch_id in (1, 2, 3):
        table.append(make_df(spark, [trip(vendorid=3 + batch_id)]), batch_id)
        assert len(table.folders(["2024-01-01"])) <= 2
    assert column(table.read(), "vendorid") == [1, 2, 3, 4, 5, 6]


def test_retention_removes_only_superseded_folders_of_the_same_run(
    spark, table, folder
):
    earlier_run_folders = table.folders(["2024-01-01"])
    writer = VersionedTable(spark, folder, kept_versions=1)
    for vendor_id in (4, 5, 6):
        previous_folders = writer.folders(["2024-01-01"])
        writer.replace(make_df(spark, [trip(vendorid=vendor_id)]), ["2024-01-01"])
    assert writer.superseded_folders() == earlier_run_folders + previous_folders
    assert column(writer.read(), "vendorid") == [2, 3, 6]


def test_journal_loads_latest_entry_at_every_length(spark, folder):
    for position in range(10):
        journal = Journal(spark, folder)
        assert journal.position == journal.state.get("position", 0) == position
        journal.append({"position": position + 1})


def test_conflicting_write_fails_without_losing_committed_rows(spark, table, folder):
    VersionedTable(spark, folder).append(make_df(spark, [trip(vendorid=4)]))
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, [trip(vendorid=5)]))
    assert column(VersionedTable(spark, folder).read(), "vendorid") == [1, 2, 3, 4]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns or types differ"):
        table.append(make_df(spark, [trip()]).drop("extra"))


def test_reading_missing_table_fails(spark, folder):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, folder).read()


def test_run_once_reuses_result_only_if_last_run_completed_with_same_inputs(
    spark, folder
):
    assert Journal(spark, folder).run_once({"month": 1}, lambda: {"try": 1}) == {
        "try": 1
    }
    assert Journal(spark, folder).run_once({"month": 1}, lambda: {"try": 2}) == {
        "try": 1
    }
    with pytest.raises(ZeroDivisionError):
        Journal(spark, folder).run_once({"month": 2}, lambda: {"try": 3 / 0})
    assert Journal(spark, folder).run_once({"month": 1}, lambda: {"try": 4}) == {
        "try": 4
    }


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    materialized_df = materialize(spark.range(10))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert materialized_df.count() == 10
    assert scratch_folder(spark, "label").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
