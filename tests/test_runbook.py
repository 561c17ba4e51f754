"""End-to-end pipeline tests for rerunning stages, skipping completed ones and reconciling row counts."""

from functools import partial
from pathlib import Path

import pytest

from meterdeck.plans import dashboards
from meterdeck.plans.runbook import run_raw_to_reports_and_model
from meterdeck.plans.support import CountMismatchError
from tests.building import (
    LOOKUP_CSV,
    make_clean_trips_df,
    generate_metered_trips,
    trip,
    write_file,
    write_text,
)
from tests.comparing import get_file_mtimes
from tests.stopping import stopped_after


@pytest.fixture
def run(spark, tmp_path, folder):
    write_file(
        tmp_path / "raw" / "first.parquet", generate_metered_trips(60, places=(1, 2, 3))
    )
    lookup_path = write_text(tmp_path / "lookup.csv", LOOKUP_CSV)
    yield partial(
        run_raw_to_reports_and_model,
        spark,
        str(tmp_path / "raw"),
        lookup_path,
        folder,
        "nightly",
    )
    spark.sql("DROP DATABASE nightly CASCADE")


def trips_covered(inventory_df):
    return {row.dataset: row.trips_covered for row in inventory_df.collect()}


def test_resume_skips_completed_stages_and_rerun_is_noop(run, folder):
    with stopped_after(dashboards, "export_report_csv", call=2):
        run()
    trip_mtimes = get_file_mtimes(Path(folder, "trips"))

    inventory_df = run()
    assert set(trips_covered(inventory_df).values()) == {60}
    assert get_file_mtimes(Path(folder, "trips")) == trip_mtimes

    all_mtimes = get_file_mtimes(folder)
    assert run().collect() == inventory_df.collect()
    assert get_file_mtimes(folder) == all_mtimes


def test_changed_inputs_rerun_dependent_stages(run, tmp_path, folder):
    run()
    model_mtimes = get_file_mtimes(Path(folder, "fare_model"))
    write_text(tmp_path / "lookup.csv", LOOKUP_CSV.splitlines()[0])
    assert trips_covered(run())["borough_summary"] == 0
    assert get_file_mtimes(Path(folder, "fare_model")) == model_mtimes

    write_file(tmp_path / "raw" / "second.parquet", [trip()])
    trip_counts = trips_covered(run())
    assert (
        trip_counts["trip_table"]
        == trip_counts["trips_by_hour"]
        == trip_counts["fare_model"]
        == 61
    )


def test_count_mismatch_between_output_and_report_fails_run(spark, run, folder):
    run()
    make_clean_trips_df(spark, [trip()]).write.partitionBy("hour_of_day").parquet(
        f"{folder}/trips", mode="append"
    )
    with pytest.raises(
        CountMismatchError, match="folder = 61, table = 61, hourly_report = 60"
    ):
        run()
