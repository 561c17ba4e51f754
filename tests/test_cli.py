"""Tests for the CLI, run in the shared test Spark session."""

import shlex
from pathlib import Path

import pytest

from meterdeck import cli
from meterdeck.queries import all_queries
from meterdeck.sources.csv_files import read_zones
from tests.building import (
    LOOKUP_CSV,
    MARCH,
    make_lookup_lines,
    generate_metered_trips,
    make_resent_trip,
    trip,
    write_file,
    write_text,
)
from tests.comparing import column


@pytest.fixture
def meterdeck(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    `~` in the command expands to a temporary directory containing raw trips and a zone lookup.
    """
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)
    write_file(
        tmp_path / "raw" / "trips.parquet",
        generate_metered_trips(50, places=(1, 2)) + [trip(fare_amount=450)],
    )
    write_text(tmp_path / "lookup.csv", LOOKUP_CSV)

    def run(command):
        cli.main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: meterdeck {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    ["publish a", "load-months a b --months May", "query none a", "conform a b"],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_conf_option_can_be_repeated():
    assert cli.build_parser().parse_args(
        "--conf a=1 --conf b=x=y list-queries".split()
    ).conf == {"a": "1", "b": "x=y"}


def test_jobs_run_in_sequence_with_options(meterdeck, spark, tmp_path):
    assert "clean_rows=50" in meterdeck("publish ~/raw ~/trips --max-fare 400")
    assert "Airfield" in meterdeck("zone-report ~/trips ~/lookup.csv --top-zones 2")
    assert "model_rows=50" in meterdeck("train ~/trips ~/model --seed 7 --strength 0.5")
    assert "is_best" in meterdeck("tune ~/trips ~/model --folds 3")

    sql = "SELECT count(*) FROM trips WHERE pulocationid < :below"
    meterdeck(
        f"sql ~/trips '{sql}' --parameters below=3 --database command_line --output ~/answer"
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [(50,)]
    spark.sql("DROP DATABASE command_line CASCADE")


def test_profile_logs_raw_trip_and_lookup_statistics(meterdeck, caplog):
    meterdeck("profile ~/raw ~/lookup.csv")
    for expected in (
        "missing_count",
        "p75",
        "after_field_rules",
        "Airfield",
        "total_locations",
    ):
        assert expected in caplog.text


def test_months_option_accepts_year_month_format(meterdeck):
    assert meterdeck("refresh-hourly ~/raw ~/summary --months 2024-02").split() == [
        "2024-02-01"
    ]
    assert "2024-02-01" in meterdeck("read-hourly ~/summary")


def test_reports_and_sketches_span_multiple_loaded_months(meterdeck, spark, tmp_path):
    def run_to_df(command):
        meterdeck(f"{command} --output ~/{command.split()[0]}")
        return spark.read.parquet(str(tmp_path / command.split()[0]))

    meterdeck("load-months ~/raw ~/months")
    for month in ("01", "02", "03"):
        meterdeck(f"sketch-routes ~/months/2024/{month} ~/routes/{month}")
        meterdeck(f"sketch-durations ~/months/2024/{month} ~/durations/{month}")
    assert ("boroughs", 1, None, "North", 51) in run_to_df(
        "zone-report ~/months/2024/* ~/lookup.csv"
    ).collect()
    assert ("all", None, 51, 4) in run_to_df("read-routes ~/routes/*").collect()
    assert (
        sum(
            column(
                run_to_df("read-durations ~/durations/*").where("probability = 0.5"),
                "trip_count",
            )
        )
        == 51
    )


def test_merge_and_upsert_commands_update_tables(meterdeck, spark, tmp_path):
    write_file(
        tmp_path / "resent.parquet",
        [make_resent_trip(1, fare_amount=45)],
        "resent_trips",
    )
    write_file(
        tmp_path / "lines.parquet",
        make_lookup_lines(MARCH, "9,West,Dock,Outer"),
        "zone_lookup_lines",
    )
    meterdeck("store-raw ~/raw ~/store")
    assert (
        meterdeck("merge-resent ~/resent.parquet ~/store --show 100").count("replaced")
        == 1
    )
    meterdeck(
        "upsert-lookup ~/lookup.csv ~/lines.parquet ~/zones --csv-folder ~/merged_lookup"
    )
    assert "Dock" in meterdeck("read-table ~/zones")
    assert column(read_zones(spark, str(tmp_path / "merged_lookup")), "locationid") == [
        1,
        2,
        3,
        8,
        9,
    ]


def test_stream_processes_available_data_and_exits(meterdeck):
    meterdeck(
        "stream-top-zones ~/raw ~/progress ~/live ~/lookup.csv --k 2 --max-files-per-batch 5"
    )
    assert "Airfield" in meterdeck("read-table ~/live")


def test_queries_can_be_listed_and_run(meterdeck, small_dir):
    assert [line.split()[0] for line in meterdeck("list-queries").splitlines()] == list(
        all_queries()
    )
    assert "trip_count" in meterdeck(f"query busiest_hour {small_dir}")


def test_readme_lists_every_command_and_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name for name in (*cli.JOBS, *all_queries()) if f"`{name}`" not in readme
    ] == []
