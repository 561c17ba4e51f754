"""Deterministic stratified sampling of trips for manual inspection.

Each trip gets an exponentially distributed arrival time from a hash of its values, and the earliest arrivals
per location are sampled, so the result does not depend on input order. Duplicate rows must not share an
arrival time: the first of m copies arrives at m times the rate of a single row, the next follows at
m - 1 times that rate, and so on.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import uniform_hash
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.ranking import ascending, top_k_per_group
from meterdeck.schema import PICKUP_TIME
from meterdeck.sources.scratch import materialize

SAMPLE_COLUMNS = (
    "pulocationid",
    PICKUP_TIME,
    "trip_distance",
    "fare_amount",
    "trip_duration_mins",
    "hour_of_day",
    "speed_mph",
)
HASH_BUCKETS = 2048


def _interarrival_time(copy: Column, n_copies: Column) -> Column:
    """Return the time between the arrival of a row's copy at zero-based index `copy` and the previous one."""
    return -F.log(uniform_hash("row_hash", copy.cast("long"))) / (n_copies - copy)


def _filter_sample_candidates(df: DataFrame, per_location: int) -> DataFrame:
    """Add `location_trips` and keep only rows that could be sampled, to avoid shuffling the rest.

    Duplicates share a hash bucket, so the largest bucket size bounds any row's number of copies. The cutoff
    time allows a margin of ten standard deviations for `per_location` trips to arrive.
    """
    location_stats = materialize(
        df.groupBy("pulocationid", F.pmod("row_hash", F.lit(HASH_BUCKETS)))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("location_trips"), F.max("count").alias("most_copies")
        )
    )
    candidate_fraction = (per_location + 10 * math.sqrt(per_location) + 50) / F.col(
        "location_trips"
    )
    cutoff = F.when(candidate_fraction < 1, -F.log1p(-candidate_fraction)).otherwise(
        math.inf
    )
    return join_lookup(df, location_stats, ["pulocationid"]).where(
        _interarrival_time(F.lit(0), F.col("most_copies")) < cutoff
    )


def stratified_sample(
    trips: DataFrame, per_location: int = 100, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to `per_location` trips per pickup location, with inverse probability weights."""
    hashed_trips = trips.select(
        *SAMPLE_COLUMNS, F.xxhash64(F.lit(seed), *SAMPLE_COLUMNS).alias("row_hash")
    )
    copy = F.col("copy")
    n_copies = F.col("copies")
    n_trips = F.col("location_trips")
    arrival_time = F.aggregate(
        F.sequence(F.lit(0), copy),
        F.lit(0.0),
        lambda acc, i: acc + _interarrival_time(i, n_copies),
    )
    arrivals = (
        _filter_sample_candidates(hashed_trips, per_location)
        .groupBy(*hashed_trips.columns, n_trips)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(0), F.least(n_copies, F.lit(per_location)) - 1)),
        )
        .withColumn(
            "time",
            F.when(copy == 0, _interarrival_time(copy, n_copies)).otherwise(
                arrival_time
            ),
        )
    )
    sample = top_k_per_group(
        arrivals, ["pulocationid"], ascending("time", *SAMPLE_COLUMNS), per_location
    )
    return sample.select(
        *SAMPLE_COLUMNS,
        n_trips,
        (n_trips / F.least(n_trips, F.lit(per_location))).alias("sample_weight")
    )
