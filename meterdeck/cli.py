"""Command-line interface with one subcommand per job. Arguments are derived from the job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterdeck import queries
from meterdeck.plans import (
    dashboards,
    exploring,
    monthly,
    publish,
    runbook,
    summaries,
    training,
    upserts,
    warehouse,
)
from meterdeck.plans.support import log
from meterdeck.session import start_session
from meterdeck.sources.csv_files import read_zones
from meterdeck.sources.trips import read_processed_trips
from meterdeck.streaming import (
    closing_hours,
    ingest,
    live_reports,
    model_monitor,
    spells,
)

JOBS: dict[str, Callable] = {
    "run": runbook.run_raw_to_reports_and_model,
    "profile": exploring.profile_delivery,
    "distinct-values": exploring.list_values,
    "publish": publish.publish_clean_trips,
    "quarantine": publish.quarantine_rejected_trips,
    "conform": publish.conform_trip_deliveries,
    "load-months": monthly.load_months,
    "register-table": warehouse.register_table,
    "sql": warehouse.answer_sql,
    "inspect-months": warehouse.inspect_months,
    "export-reports": dashboards.export_dashboard_reports,
    "zone-report": dashboards.zone_analysis_report,
    "refresh-hourly": monthly.refresh_hourly_summary,
    "sketch-durations": summaries.store_duration_sketches,
    "sketch-routes": summaries.store_route_sketches,
    "train": training.train_fare_model,
    "tune": training.tune_fare_model,
    "train-durations": training.train_duration_model,
    "score": training.score_fare_requests,
    "store-raw": upserts.store_raw_trips,
    "merge-resent": upserts.merge_resent_trips,
    "upsert-lookup": upserts.upsert_zone_lookup,
    "compact-table": upserts.compact_table,
    "stream-clean": ingest.append_clean_trips,
    "stream-distinct": ingest.append_distinct_trips,
    "stream-resent": ingest.upsert_resent_trips,
    "stream-score": ingest.append_scored_requests,
    "stream-hourly": live_reports.update_trips_by_hour,
    "stream-top-zones": live_reports.update_top_pickup_zones,
    "stream-boroughs": live_reports.update_borough_windows,
    "stream-quality": live_reports.update_quality_counts,
    "stream-spells": spells.update_busy_spells,
    "stream-close-hours": closing_hours.close_hours,
    "stream-model-errors": model_monitor.monitor_fare_model,
    "read-table": upserts.read_table,
    "read-hourly": monthly.hourly_report_history,
    "read-durations": summaries.read_duration_quantiles,
    "read-routes": summaries.read_route_counts,
    "read-quality": live_reports.read_quality_report,
    "read-spells": spells.read_busy_spells,
    "read-closed-hours": closing_hours.read_hour_ledger,
    "read-model-errors": model_monitor.read_model_errors,
    "query": queries.run_query,
}

# DataFrame parameters are passed as paths on the command line and loaded with these readers.
READERS = {
    "zones": read_zones,
    "trips": read_processed_trips,
    "lines": lambda spark, path: spark.read.parquet(path),
}


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


class _KeyValueAction(argparse.Action):
    """Argparse action that collects NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            raise argparse.ArgumentError(self, "expected NAME=VALUE")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace,
            self.dest,
            existing | dict(value.split("=", 1) for value in values),
        )


_KEY_VALUE_OPTIONS = {"action": _KeyValueAction, "metavar": "NAME=VALUE"}

# Argparse options by parameter name. Unlisted parameters are parsed as strings, or as numbers if so annotated.
ARGUMENTS = {
    "raw_path": {"help": "raw trips: a Parquet file, folder or pattern"},
    "resent_path": {"help": "corrected and late records, as Parquet"},
    "requests_path": {"help": "planned trips, as Parquet"},
    "charges_path": {
        "help": "the folder or pattern at which charged fares arrive, as Parquet"
    },
    "lookup_path": {"help": "the zone lookup, as CSV with a header"},
    "zones": {"help": "the zone lookup, as CSV with a header"},
    "lines": {"help": "the lines of later lookup releases, as Parquet"},
    "trip_folder": {"help": "published trips"},
    "trips": {"help": "published trips"},
    "folder": {"help": "the folder that holds the stored rows"},
    "root": {"help": "the folder under which the job keeps its output and progress"},
    "export_folder": {"help": "gets a folder with one CSV file for each report"},
    "model_path": {"help": "the folder of the saved fare model"},
    "duration_model_path": {"help": "the folder of the saved duration model"},
    "csv_folder": {"help": "also replace this folder with the merged lookup as CSV"},
    "path": {"help": "the folder or pattern at which Parquet files arrive"},
    "checkpoint": {"help": "the folder in which the stream keeps its progress"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "max_files_per_batch": {"type": int, "help": "default: all new files"},
    "data_dir": {
        "help": "the folder that holds trips.parquet, zones.parquet and the other data sets"
    },
    "query": {
        "choices": queries.all_queries(),
        "metavar": "query",
        "help": "a name from list-queries",
    },
    "months": {
        "nargs": "+",
        "type": month,
        "metavar": "YYYY-MM",
        "help": "default: those not taken in yet",
    },
    "features": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "default: the fare model's six",
    },
    "key": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "split by these columns; default: each row on its own",
    },
    "columns": {"nargs": "+", "metavar": "COLUMN"},
    "table_path": {"help": "any table, as Parquet"},
    "infer_lookup": {
        "help": "take the lookup's columns from its header, so that it may have further ones"
    },
    "max_gap": {"type": minutes, "metavar": "MINUTES"},
    "lateness": {"type": minutes, "metavar": "MINUTES"},
    "paths": {
        **_KEY_VALUE_OPTIONS,
        "nargs": "+",
        "help": "each delivery's name and Parquet path",
    },
    "parameters": {
        **_KEY_VALUE_OPTIONS,
        "nargs": "+",
        "help": "values for the query's :name markers",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options, flattening dataclass parameters."""
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type = parameter.annotation
        type_kwargs = (
            {"action": "store_true"}
            if arg_type is bool
            else {"type": arg_type if arg_type in (int, float) else str}
        )
        kwargs = type_kwargs | ARGUMENTS.get(name, {})
        if is_dataclass(arg_type):
            _add_arguments(parser, arg_type)
        elif parameter.default is not parameter.empty:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                default=parameter.default,
                **{"help": "default: %(default)s", **kwargs},
            )
        elif arg_type is not SparkSession:
            parser.add_argument(name, **kwargs)


def _call_with_arguments(
    function: Callable, spark: SparkSession, arguments: argparse.Namespace
):
    def resolve_argument(name: str, arg_type: type):
        if arg_type is SparkSession:
            return spark
        if is_dataclass(arg_type):
            return _call_with_arguments(arg_type, spark, arguments)
        value = getattr(arguments, name)
        return READERS[name](spark, value) if arg_type is DataFrame else value

    parameters = inspect.signature(function).parameters
    return function(
        **{
            name: resolve_argument(name, parameter.annotation)
            for name, parameter in parameters.items()
        }
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterdeck", description="Clean, report on and model metered cab trips."
    )
    parser.add_argument(
        "--conf", **_KEY_VALUE_OPTIONS, nargs=1, help="a Spark setting; may be repeated"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _add_arguments(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="rows to print; default: 50",
            )
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
    subparsers.add_parser(
        "list-queries", help="Name the ready-made queries and say what each returns."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in queries.all_queries().items():
            print(f"{name:<32} {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    result = _call_with_arguments(
        JOBS[args.command], start_session(f"meterdeck {args.command}", args.conf), args
    )
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=60)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
