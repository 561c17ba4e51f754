"""Upsert and maintenance jobs for versioned tables such as the raw trips and the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.operators import resends
from meterdeck.operators.deliveries import union_with_schema_merge
from meterdeck.operators.zone_releases import apply_releases, diff_lookups
from meterdeck.plans.support import log
from meterdeck.session import create_publishing_session
from meterdeck.sources import files
from meterdeck.sources.csv_files import write_zones
from meterdeck.sources.deliveries import DeliveryReader
from meterdeck.sources.scratch import checkpoint_root, materialize
from meterdeck.sources.versioned_table import VersionedTable


def raw_trip_store(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the raw trips table, partitioned by `file_month`. `outcome` is `kept`, `replaced` or `inserted`."""
    return VersionedTable(spark, folder, "file_month")


def store_raw_trips(spark: SparkSession, raw_path: str, folder: str) -> list[str]:
    """Append new deliveries to the raw trips table and return their months. Earlier upserts are preserved."""
    spark = create_publishing_session(spark)
    table = raw_trip_store(spark, folder)
    reader = DeliveryReader(spark, raw_path, folder)
    loaded_months = table.notes.get("delivered", [])
    new_months = {
        month.isoformat(): month
        for month in reader.months
        if month.isoformat() not in loaded_months
    }
    if new_months or not table.exists:
        metadata_defaults = {
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "record_id": F.lit(None).cast("bigint"),
            "outcome": F.lit("kept"),
        }
        new_df = reader.read(*new_months.values()).withColumns(metadata_defaults)
        table.append(
            (
                union_with_schema_merge([table.read(()), new_df])
                if table.exists
                else new_df
            ),
            notes={"delivered": [*loaded_months, *new_months]},
        )
    return list(new_months)


def merge_resent_trips(spark: SparkSession, resent_path: str, folder: str) -> DataFrame:
    """Upsert the latest record for each resent trip, replacing its stored rows, and return the merged table.

    Only the affected month partitions are rewritten, in one atomic commit, so an interrupted merge
    is safe to retry. Batches can arrive out of order: an older record never replaces a newer one.
    """
    # Resolve the checkpoint directory first: a new session does not inherit one set only in the caller's session.
    checkpoint_root(spark)
    caller_session = spark
    spark = create_publishing_session(spark)
    table = raw_trip_store(spark, folder)
    stored_df = table.read()
    corrections = materialize(
        resends.get_pending_corrections(
            stored_df,
            resends.build_corrections(stored_df, spark.read.parquet(resent_path)),
        )
    )

    stored_months_df = corrections.select(F.explode("stored_months"))
    affected_months = table.periods_of(
        corrections.select("file_month").union(stored_months_df)
    )
    unchanged_df = resends.get_uncorrected_trips(
        table.read(affected_months), corrections
    )
    table.replace(
        unchanged_df.unionByName(corrections.drop("stored_months")), affected_months
    )
    log.info("Rewrote the months %s of %s", sorted(affected_months), folder)
    return raw_trip_store(caller_session, folder).read().drop(*resends.RECORD_ORDER)


def upsert_zone_lookup(
    zones: DataFrame, lines: DataFrame, folder: str, csv_folder: str | None = None
) -> DataFrame:
    """Upsert release lines into the lookup table, seeded from `zones` if absent, and return it diffed with `zones`."""
    table = VersionedTable(zones.sparkSession, folder)
    if not table.exists:
        table.replace(zones)
    table.replace(apply_releases(table.read(), lines))
    if csv_folder:
        files.require_replaceable(
            zones.sparkSession,
            csv_folder,
            folder,
            *zones.inputFiles(),
            *lines.inputFiles()
        )
        write_zones(table.read(), csv_folder)
    return diff_lookups(zones, table.read())


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a versioned table maintained by a merge or streaming job."""
    return VersionedTable(spark, folder).read()


def compact_table(spark: SparkSession, folder: str) -> list[str]:
    """Compact a table's small appends into larger files and return the superseded folders."""
    table = VersionedTable(spark, folder)
    log.info("Compacted the periods %s of %s", sorted(table.compact()), folder)
    return table.superseded_folders()
