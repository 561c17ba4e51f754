"""Parse and apply zone lookup releases, which arrive as raw CSV lines that may be malformed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterdeck.operators.totals import mean, sum_exprs, trip_totals
from meterdeck.schema import PICKUP_TIME, ZONE_NAME_COLUMNS, ZONE_SCHEMA

# Spark's CSV reader silently repairs stray and unclosed quotes, so lines are validated with a regex.
# Possessive quantifiers prevent very long names from overflowing the regex engine's stack.
_ID_PATTERN = r'([0-9]{1,18}|"[0-9]{1,18}")'
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_ID_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)

# Identifies the source line of a location's names. Later lines take precedence; base lookup rows have nulls here.
LINE_ORDER = ("release_date", "line_no", "line_id")


def _extract_field(group_index: int) -> Column:
    """Extract and unquote a field of `line_text`; return null if it is empty or the line is malformed."""
    raw_value = F.regexp_extract("line_text", _VALID_LINE_PATTERN, group_index)
    unquoted = F.replace(
        F.substr(raw_value, F.lit(2), F.length(raw_value) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(raw_value.startswith('"'), unquoted).otherwise(raw_value), F.lit("")
    )


def parse_lookup_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns with a `status` of `ok` or `malformed`, skipping headers and empty lines."""
    fields = [
        _extract_field(group_index).cast(field.dataType).alias(field.name)
        for group_index, field in enumerate(StructType.fromDDL(ZONE_SCHEMA), start=1)
    ]
    status = F.when(F.col("line_text").rlike(_VALID_LINE_PATTERN), "ok").otherwise(
        "malformed"
    )
    data_lines = lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
    return data_lines.select(*LINE_ORDER, status.alias("status"), *fields)


def _latest_names(lookup: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """Return the latest valid record for each value of `keys`, falling back to the existing lookup row."""
    updates = parse_lookup_lines(lines).where(F.col("status") == "ok").drop("status")
    return (
        lookup.unionByName(updates, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max(F.struct(*LINE_ORDER, *ZONE_NAME_COLUMNS)).alias("latest"))
        .select(
            "locationid",
            *[
                F.col("latest")[name].alias(name)
                for name in (*ZONE_NAME_COLUMNS, *LINE_ORDER)
            ],
        )
    )


def apply_releases(lookup: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid lines into the lookup, keeping the latest record per location.

    The result retains the `LINE_ORDER` columns, so applying releases is idempotent and order-independent.
    """
    return _latest_names(lookup, lines, "locationid")


def build_lookup_history(zones: DataFrame, lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of location names over [`valid_from`, `valid_until`); null means unbounded."""
    version_window = Window.partitionBy("locationid").orderBy(
        F.asc_nulls_first("release_date")
    )
    return _latest_names(zones, lines, "locationid", "release_date").select(
        "locationid",
        *ZONE_NAME_COLUMNS,
        F.col("release_date").alias("valid_from"),
        F.lead("release_date").over(version_window).alias("valid_until"),
    )


def borough_trips_as_of(
    trips: DataFrame, zones: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate each delivery's trips by pickup borough, using a point-in-time join on the pickup date.

    `moved_trips` counts the trips that joining to `zones` alone would assign to another borough or drop.
    """
    day = F.col("pickup_date")
    versions = build_lookup_history(zones, lines).withColumnRenamed(
        "locationid", "pulocationid"
    )
    is_effective = (F.coalesce("valid_from", day) <= day) & (
        day < F.coalesce("valid_until", F.date_add(day, 1))
    )
    base_lookup = zones.select(
        F.col("locationid").alias("pulocationid"), F.struct("borough").alias("listed")
    )
    moved_count = F.when(F.col("listed").eqNullSafe(F.struct("borough")), 0).otherwise(
        F.col("trip_count")
    )
    return (
        trip_totals(
            trips,
            "file_month",
            "pulocationid",
            F.to_date(PICKUP_TIME).alias("pickup_date"),
        )
        .join(versions, "pulocationid")
        .where(is_effective)
        .join(base_lookup, "pulocationid", "left")
        .groupBy("file_month", "borough")
        .agg(
            *sum_exprs("trip_count", "fare_sum"),
            F.sum(moved_count).alias("moved_trips"),
        )
        .select("file_month", "borough", "trip_count", "moved_trips", mean("fare"))
    )


def diff_lookups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the newer lookup with each location marked `inserted`, `updated` or `unchanged`."""
    names = F.struct(*ZONE_NAME_COLUMNS)
    change_type = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier").eqNullSafe(names), "unchanged")
        .otherwise("updated")
    )
    joined_df = after.join(
        before.select("locationid", names.alias("earlier")), "locationid", "left"
    )
    return joined_df.select(
        "locationid", *ZONE_NAME_COLUMNS, "release_date", change_type.alias("outcome")
    )
