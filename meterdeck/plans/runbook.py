"""End-to-end pipeline from raw trips to published Parquet, a SQL table, CSV reports and a saved fare model."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.functions.rules import Limits
from meterdeck.models.fare import FareSettings, extract_fare_formula, load_fare_model
from meterdeck.plans.dashboards import (
    REPORT_FILES,
    export_dashboard_reports,
    read_dashboard_reports,
)
from meterdeck.plans.publish import publish_clean_trips
from meterdeck.plans.support import require_equal_counts
from meterdeck.plans.training import train_fare_model
from meterdeck.sources import files
from meterdeck.sources.catalog import register_trips_table
from meterdeck.sources.journal import Journal
from meterdeck.sources.scratch import create_local_df
from meterdeck.sources.trips import read_processed_trips


def run_raw_to_reports_and_model(
    spark: SparkSession,
    raw_path: str,
    lookup_path: str,
    root: str,
    database: str = "meterdeck",
    table: str = "trips",
    limits: Limits = Limits(),
    settings: FareSettings = FareSettings(),
) -> DataFrame:
    """Write `root/trips`, `root/reports` and `root/fare_model`, and return an inventory of the outputs.

    Each stage records its start, completion and inputs in a journal. A rerun skips stages that
    completed with the same inputs and runs the rest. Table registration always runs: it is
    cheap, and the catalog may not persist across sessions.
    """
    trip_folder, export_folder, model_path = (
        files.join(root, name) for name in ("trips", "reports", "fare_model")
    )

    def get_stage_journal(name: str) -> Journal:
        return Journal(spark, files.join(root, "_stages", name))

    publish_journal = get_stage_journal("publish")
    publish_report = publish_journal.run_once(
        {"raw": files.fingerprint(spark, raw_path), "limits": asdict(limits)},
        lambda: asdict(publish_clean_trips(spark, raw_path, trip_folder, limits)),
    )
    table_name = register_trips_table(spark, database, table, trip_folder)
    get_stage_journal("reports").run_once(
        {
            "publication": publish_journal.position,
            "lookup": files.fingerprint(spark, lookup_path),
        },
        lambda: export_dashboard_reports(
            spark, trip_folder, lookup_path, export_folder
        ),
    )

    folder_count = read_processed_trips(spark, trip_folder).count()
    table_count = spark.table(table_name).count()
    report_counts = _collect_report_counts(spark, export_folder)
    require_equal_counts(
        folder=folder_count,
        table=table_count,
        hourly_report=report_counts["trips_by_hour"][1],
    )

    training_report = get_stage_journal("fare_model").run_once(
        {"publication": publish_journal.position, "settings": asdict(settings)},
        lambda: asdict(train_fare_model(spark, trip_folder, model_path, settings)),
    )
    coefficients = extract_fare_formula(load_fare_model(spark, model_path)).coefficients
    inventory = [
        ("raw_trips", publish_report["raw_rows"], publish_report["raw_rows"]),
        ("published_trips", folder_count, folder_count),
        ("trip_table", table_count, table_count),
        *[
            (name, row_count, trip_count)
            for name, (row_count, trip_count) in report_counts.items()
        ],
        (
            "fare_model",
            len(coefficients),
            training_report["train_rows"] + training_report["test_rows"],
        ),
    ]
    return create_local_df(
        spark, inventory, "dataset string, row_count bigint, trips_covered bigint"
    )


def _collect_report_counts(
    spark: SparkSession, export_folder: str
) -> dict[str, tuple[int, int]]:
    """Return the row count and trip count of each exported report."""
    counts_df = (
        read_dashboard_reports(spark, export_folder)
        .groupBy("report")
        .agg(F.count("*"), F.sum("trip_count"))
    )
    return dict.fromkeys(REPORT_FILES, (0, 0)) | {
        name: (rows, trips) for name, rows, trips in counts_df.collect()
    }
