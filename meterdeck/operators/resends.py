"""Upsert logic for corrected and late-arriving records, which replace all stored rows with the same trip key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import finite_or_zero
from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import clean_trips
from meterdeck.operators.deliveries import common_types
from meterdeck.operators.joins import join_null_safe, join_rare_keys
from meterdeck.schema import TRIP_KEY
from meterdeck.sources.scratch import materialize

# Ordering columns that determine the latest version of a trip.
RECORD_ORDER = ("received_at", "record_id")


def get_latest_records(resends: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate by trip key, keeping the latest `received_at` and breaking ties by highest `record_id`.

    `extra_aggs` maps output column names to additional aggregates computed per trip key.
    """
    payload_columns = [
        name for name in resends.columns if name.lower() not in (*TRIP_KEY, *extra_aggs)
    ]
    latest = F.max_by(F.struct(*payload_columns), F.struct(*RECORD_ORDER))
    return (
        resends.groupBy(*TRIP_KEY)
        .agg(
            latest.alias("latest"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .select(*TRIP_KEY, "latest.*", *extra_aggs)
    )


def build_corrections(raw_trips: DataFrame, resends: DataFrame) -> DataFrame:
    """Materialize the latest resent record per trip, conformed to the schema of `raw_trips`."""
    widened_types = common_types({"stored": raw_trips, "resent": resends})
    narrow_columns = [
        name
        for name, data_type in raw_trips.dtypes
        if widened_types[name.lower()] != data_type
    ]
    if narrow_columns:
        raise ValueError(
            f"The stored columns {', '.join(narrow_columns)} are too narrow for the resent records"
        )
    resend_columns = {name.lower() for name in resends.columns}
    columns = [
        (F.col(name) if name.lower() in resend_columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in raw_trips.dtypes
    ]
    return materialize(get_latest_records(resends).select(*columns))


def _join_correction_keys(
    trips: DataFrame, corrections: DataFrame, how: str
) -> DataFrame:
    """Join trips to the correction keys. After a left join, `corrected` is true or null."""
    correction_keys = corrections.select(*TRIP_KEY, F.lit(True).alias("corrected"))
    return join_rare_keys(trips, correction_keys, TRIP_KEY, how)


def get_pending_corrections(
    stored_trips: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the corrections that would change stored data, with their `outcome` and the trip's `stored_months`.

    Stored rows carry the RECORD_ORDER columns of their source record, which are null for original deliveries. A
    correction is skipped if a newer version is stored, or if it is already the trip's only stored row.
    """
    version = F.struct(*RECORD_ORDER)
    oldest = F.col("oldest")
    newest = F.col("newest")
    stored_versions = (
        _join_correction_keys(stored_trips, corrections, "left_semi")
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(version).alias("oldest"),
            F.max(version).alias("newest"),
            F.collect_set("file_month").alias("stored_months"),
        )
    )
    outcome = F.when(newest.isNull(), "inserted").when(
        (version > oldest) & (version >= newest), "replaced"
    )
    return (
        join_null_safe(corrections, stored_versions, TRIP_KEY, "left")
        .withColumn("outcome", outcome)
        .where(F.col("outcome").isNotNull())
        .drop("oldest", "newest")
    )


def get_uncorrected_trips(raw_trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows of `raw_trips` that have no matching correction."""
    return _join_correction_keys(raw_trips, corrections, "left_anti")


def restate_hourly_totals(
    raw_trips: DataFrame, resends: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return clean trip counts and fare totals per month and hour, before and after applying resent records.

    A correction replaces the original even if only one of them passes validation, so it can remove a trip from
    the report or restore a rejected one. Both sets of totals come from a single scan of the trips.
    """
    corrections = build_corrections(raw_trips, resends)
    originals = _join_correction_keys(
        clean_trips(raw_trips, limits), corrections, "left"
    )

    def select_with_flags(trips: DataFrame, before: Column, after: Column) -> DataFrame:
        flags = before.alias("before"), after.alias("after")
        return trips.select("file_month", "hour_of_day", "fare_amount", *flags)

    def sum_fares(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("fare_amount")).otherwise(0.0)).alias(
            f"fare_{flag}"
        )

    return (
        select_with_flags(
            originals, before=F.lit(True), after=F.col("corrected").isNull()
        )
        .unionByName(
            select_with_flags(
                clean_trips(corrections, limits), before=F.lit(False), after=F.lit(True)
            )
        )
        .groupBy("file_month", "hour_of_day")
        .agg(
            F.count_if("before").alias("trips_before"),
            F.count_if("after").alias("trips_after"),
            sum_fares("before"),
            sum_fares("after"),
        )
    )


def summarize_resend_changes(raw_trips: DataFrame, resends: DataFrame) -> DataFrame:
    """Count resent trips by month and `change` type, with their mean delay and net fare change.

    The type is the first match among `new_trip`, `voided`, `fare`, `tip`, `passengers`, `total` and `nothing`. If a
    trip has multiple stored rows, as with a reversal, the row with the highest total is treated as the original.
    """
    change_columns = {
        "fare": "fare_amount",
        "tip": "tip_amount",
        "passengers": "passenger_count",
        "total": "total_amount",
    }
    value_columns = ["total_amount", "fare_amount", "tip_amount", "passenger_count"]
    records = resends.select(*TRIP_KEY, *RECORD_ORDER, "file_month", *value_columns)
    latest = materialize(get_latest_records(records))
    originals = (
        _join_correction_keys(raw_trips, latest, "left_semi")
        .groupBy(*TRIP_KEY)
        .agg(F.max(F.struct(*value_columns)).alias("original"))
    )

    original = F.col("original")
    is_voided = (F.col("total_amount") == 0) & (original["total_amount"] != 0)
    change = F.when(original.isNull(), "new_trip").when(is_voided, "voided")
    for change_type, name in change_columns.items():
        change = change.when(~F.col(name).eqNullSafe(original[name]), change_type)
    return (
        join_null_safe(latest, originals, TRIP_KEY, "left")
        .groupBy("file_month", change.otherwise("nothing").alias("change"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(F.datediff("received_at", F.last_day("file_month"))).alias(
                "avg_days_late"
            ),
            F.sum(
                finite_or_zero(F.col("fare_amount"))
                - finite_or_zero(original["fare_amount"])
            ).alias("fare_change"),
        )
    )
