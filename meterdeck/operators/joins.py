"""Skew-resistant joins for data in which one location or route accounts for a large share of the trips.

Most reports do not need these: they aggregate by location first and join the small result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.rules import all_of
from meterdeck.operators.candidates import mark_candidates
from meterdeck.operators.skew import crowding
from meterdeck.schema import ZONE_NAME_COLUMNS

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_in_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a flat table is small enough to broadcast, estimating 8 bytes per field plus string data.

    This runs a Spark job, so materialize the table first if it is expensive to compute.
    """
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(8 * (len(table.columns) + 1)).cast("long"))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if fits_in_broadcast(table) else table


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join a fact table to a lookup with one or a few rows per key (inner, left, semi or anti join).

    Uses a broadcast join if the lookup's estimated size is small enough, and a salted join otherwise.
    """
    if not fits_in_broadcast(lookup, max_bytes):
        return join_salted(facts, lookup, keys, how, nulls_match)
    join_fn = join_null_safe if nulls_match else DataFrame.join
    return join_fn(facts, F.broadcast(lookup), list(keys), how)


def join_rare_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe variant of `join_lookup` for a lookup that matches only a small fraction of the fact rows.

    If the lookup is too large to broadcast, only candidate matches are shuffled.
    """
    if fits_in_broadcast(lookup):
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    flagged_facts = mark_candidates(facts, lookup, keys)
    is_candidate = F.col("_is_candidate")
    joined = join_salted(
        flagged_facts.where(is_candidate), lookup, keys, how, nulls_match=True
    )
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged_facts.where(~is_candidate), allowMissingColumns=True
        )
    return joined.drop("_is_candidate")


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Salted shuffle join variant of `join_lookup`. `facts` is scanned twice.

    The rows of each hot key are salted by input partition ID, and the matching lookup row is
    replicated for every salt value.
    """
    join_fn = join_null_safe if nulls_match else DataFrame.join
    num_salts = crowding(facts, keys)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_fn(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def select_zone_lookup(
    zones: DataFrame, key: str, *name_columns: str, prefix: str = ""
) -> DataFrame:
    """Select name columns from the zone lookup, aliasing `locationid` to the join key `key`."""
    return zones.select(
        F.col("locationid").alias(key),
        *[F.col(name).alias(prefix + name) for name in name_columns],
    )


def join_pickup_zone(
    trips: DataFrame, zones: DataFrame, name_columns: Sequence[str] = ZONE_NAME_COLUMNS
) -> DataFrame:
    """Give each trip the names of its pickup location. Trips from unlisted locations are left out."""
    return join_lookup(
        trips,
        select_zone_lookup(zones, "pulocationid", *name_columns),
        ["pulocationid"],
    )
