"""Audits for issues that survive cleaning: duplicates, reversals, out-of-month dates, unknown IDs and billing gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.clock import month_of
from meterdeck.functions.numeric import HALF_A_CENT, is_finite
from meterdeck.functions.rules import Limits, is_clean
from meterdeck.operators.candidates import filter_candidates, mark_candidates
from meterdeck.operators.cleaning import with_derived_columns
from meterdeck.operators.ranking import share_within
from meterdeck.operators.routes import location_traffic
from meterdeck.operators.totals import trip_totals
from meterdeck.schema import CHARGE_COLUMNS, PICKUP_TIME, ROUTE_KEY, TRIP_KEY
from meterdeck.sources.scratch import materialize


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicated trip keys with their counts of rows, distinct fares and deliveries.

    Duplicates are rare, so the full shuffle carries only a hash of each key. Candidate duplicates
    are then grouped by the full key to eliminate false positives.
    """
    hashed_trips = trips.select(
        *TRIP_KEY, "fare_amount", "file_month", F.xxhash64(*TRIP_KEY).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed_trips.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    return (
        filter_candidates(hashed_trips, duplicate_hashes, ["hash"])
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("fare_amount").alias("distinct_fares"),
            F.count_distinct("file_month").alias("deliveries"),
            F.min("file_month").alias("first_file_month"),
        )
        .where(F.col("copies") > 1)
    )


def net_fares_after_reversals(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute gross and net fares per pickup location.

    A reversal is a raw row with a negative fare. It cancels one clean trip with the same trip key and the
    opposite fare; the two are matched by counting each per key and amount. Trips that cannot match a reversal
    are aggregated map-side by location only.
    """
    is_reversal = F.col("fare_amount") < 0
    match_keys = [*TRIP_KEY, "fare"]
    df = with_derived_columns(raw).withColumn("fare", F.abs("fare_amount"))
    reversals = materialize(df.where(is_reversal).select(*match_keys))
    charges = (
        mark_candidates(df.where(is_clean(limits) | is_reversal), reversals, match_keys)
        .groupBy(
            "pulocationid",
            *[F.when(F.col("_is_candidate"), F.col(name)) for name in match_keys]
        )
        .agg(
            F.count_if(~is_reversal).alias("trips"),
            F.count_if(is_reversal).alias("reversals"),
            F.avg("fare").alias("fare"),
        )
    )
    trip_count = F.col("trips")
    cancelled_count = F.least("trips", "reversals")
    return (
        charges.where(trip_count > 0)
        .groupBy("pulocationid")
        .agg(
            F.sum(trip_count).alias("trip_count"),
            F.sum(cancelled_count).alias("cancelled_trips"),
            F.sum(F.col("fare") * trip_count).alias("gross_fare"),
            F.sum(F.col("fare") * (trip_count - cancelled_count)).alias("net_fare"),
        )
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Count each delivery's trips by pickup month. `months_late` is negative for future-dated pickups."""
    return trip_totals(
        trips, "file_month", month_of(PICKUP_TIME).alias("pickup_month")
    ).select(
        "file_month",
        "pickup_month",
        F.months_between(month_of("file_month"), "pickup_month")
        .cast("int")
        .alias("months_late"),
        "trip_count",
        share_within("trip_count", "file_month").alias("delivery_share"),
    )


def unmatched_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip location IDs missing from the lookup (`not_in_lookup`) and lookup IDs with no trips (`unused`)."""
    traffic = location_traffic(trip_totals(trips, *ROUTE_KEY))
    lookup_ids = zones.select("locationid", F.lit(True).alias("listed"))
    problem = F.when(F.col("listed").isNull(), "not_in_lookup").when(
        F.col("pickup_count").isNull(), "unused"
    )
    return (
        traffic.join(lookup_ids, "locationid", "full")
        .select("locationid", problem.alias("problem"), "pickup_count", "dropoff_count")
        .where(F.col("problem").isNotNull())
        .fillna({"pickup_count": 0, "dropoff_count": 0})
    )


def reconcile_bills(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals with itemised charges per delivery and vendor: `matches`, `over`, `under` or `unknown`.

    Null charges are treated as 0. `gap_sum` is the amount billed minus the charges, or null if unknown.
    """
    gap = F.col("gap")
    difference = F.col("total_amount") - sum(
        F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS
    )
    status = (
        F.when(~is_finite(gap), "unknown")
        .when(gap > HALF_A_CENT, "over")
        .when(gap < -HALF_A_CENT, "under")
        .otherwise("matches")
    )
    return (
        trips.withColumn("gap", difference)
        .groupBy("file_month", "vendorid", status.alias("verdict"))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(F.when(is_finite(gap), gap)).alias("gap_sum"),
        )
        .withColumn("trip_share", share_within("trip_count", "file_month", "vendorid"))
    )
