"""Dashboard reports and the headline metrics derived from them.

The `*_report` functions take `trip_totals` output, so one scan, a stored summary or a stream can
feed several of them. Zones are grouped by name: location IDs with the same zone and borough are combined.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import percentage
from meterdeck.functions.rules import Limits, is_clean
from meterdeck.operators.cleaning import with_derived_columns
from meterdeck.operators.joins import select_zone_lookup
from meterdeck.operators.ranking import (
    order_by_count_desc,
    order_report,
    top_k,
    total_over,
)
from meterdeck.operators.totals import (
    TOTAL_COLUMNS,
    mean_exprs,
    roll_up,
    rounded_mean_exprs,
    sum_exprs,
    trip_totals,
    with_pickup_names,
)
from meterdeck.sources.scratch import materialize

PATTERN_GROUPING_SETS = (
    ("borough", "zone", "hour_of_day"),
    ("borough", "zone"),
    ("borough", "hour_of_day"),
    ("borough",),
    ("hour_of_day",),
    (),
)


def hourly_report(totals_by_hour: DataFrame) -> DataFrame:
    return totals_by_hour.select(
        "hour_of_day", "trip_count", *rounded_mean_exprs("fare", "distance", "duration")
    )


def zone_report(totals_by_location: DataFrame, zones: DataFrame) -> DataFrame:
    by_zone = roll_up(with_pickup_names(totals_by_location, zones), "zone", "borough")
    return by_zone.select(
        "zone",
        "borough",
        F.col("trip_count").alias("pickup_count"),
        *rounded_mean_exprs("fare")
    )


def top_zone_report(
    totals_by_location: DataFrame, zones: DataFrame, k: int = 50
) -> DataFrame:
    return top_k(
        zone_report(totals_by_location, zones),
        order_by_count_desc("pickup_count", "zone", "borough"),
        k,
    )


def borough_report(totals_by_location: DataFrame, zones: DataFrame) -> DataFrame:
    by_borough = roll_up(with_pickup_names(totals_by_location, zones), "borough")
    return by_borough.select(
        "borough", "trip_count", *rounded_mean_exprs("fare", "distance")
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Return the trip count and mean fare, distance and duration for each pickup hour with trips."""
    return hourly_report(trip_totals(trips, "hour_of_day")).orderBy("hour_of_day")


def pickup_zone_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup count and mean fare per named zone."""
    return zone_report(trip_totals(trips, "pulocationid"), zones)


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 50) -> DataFrame:
    """Return the top `k` zones by pickup count with their mean fares, busiest first."""
    return top_zone_report(trip_totals(trips, "pulocationid"), zones, k).drop(
        "position"
    )


def top_pickup_counts(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` zones by pickup count, busiest first."""
    return top_pickup_zones(trips, zones, k).drop("avg_fare")


def borough_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, mean fare and mean distance per pickup borough, busiest first."""
    report = borough_report(trip_totals(trips, "pulocationid"), zones)
    return report.orderBy(*order_by_count_desc("trip_count", "borough"))


def trips_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count per pickup borough, busiest first."""
    return borough_summary(trips, zones).select("borough", "trip_count")


def zone_analysis(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` busiest zones (report `top_zones`) and all boroughs (report `boroughs`) in a single scan."""
    by_location = with_pickup_names(
        trips.groupBy("pulocationid").agg(F.count("*").alias("trip_count")), zones
    )
    by_zone = materialize(
        by_location.groupBy("zone", "borough").agg(*sum_exprs("trip_count"))
    )
    by_borough = by_zone.groupBy("borough").agg(*sum_exprs("trip_count"))
    top_zones = top_k(by_zone, order_by_count_desc("trip_count", "zone", "borough"), k)
    boroughs = order_report(by_borough, order_by_count_desc("trip_count", "borough"))
    return top_zones.select(F.lit("top_zones").alias("report"), "*").unionByName(
        boroughs.withColumn("report", F.lit("boroughs")), allowMissingColumns=True
    )


def _get_peak_hour(totals_by_hour: DataFrame, measure: str) -> DataFrame:
    return (
        hourly_report(totals_by_hour).orderBy(F.desc(measure), "hour_of_day").limit(1)
    )


def busiest_hour(trips: DataFrame) -> DataFrame:
    """Return the hour with the most trips, breaking ties by earliest hour."""
    return _get_peak_hour(trip_totals(trips, "hour_of_day"), "trip_count").select(
        "hour_of_day", "trip_count"
    )


def highest_fare_hour(trips: DataFrame) -> DataFrame:
    """Return the hour with the highest rounded mean fare, breaking ties by earliest hour."""
    return _get_peak_hour(trip_totals(trips, "hour_of_day"), "avg_fare").select(
        "hour_of_day", "avg_fare", "trip_count"
    )


def top_pickup_location(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the named zone with the most pickups."""
    return top_pickup_counts(trips, zones, k=1)


def _borough_shares(totals_by_location: DataFrame, zones: DataFrame) -> DataFrame:
    boroughs = select_zone_lookup(zones, "pulocationid", "borough").withColumn(
        "listed", F.lit(True)
    )
    return (
        roll_up(
            totals_by_location.join(boroughs, "pulocationid", "left"),
            "borough",
            "listed",
        )
        .withColumn(
            "share_pct", percentage(F.col("trip_count"), total_over("trip_count"))
        )
        .where("listed")
        .select("borough", "trip_count", "share_pct")
    )


def borough_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each borough's percentage of all trips. Trips from unlisted locations count only in the divisor."""
    return _borough_shares(trip_totals(trips, "pulocationid"), zones)


def headline_metrics(
    raw_trips: DataFrame, zones: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute the dashboard's headline metrics in a single scan, as (`figure`, `subject`, `value`) rows."""
    flagged_trips = with_derived_columns(raw_trips).withColumn(
        "is_clean", is_clean(limits).eqNullSafe(True)
    )
    totals = materialize(
        trip_totals(flagged_trips, "is_clean", "hour_of_day", "pulocationid")
    )
    clean_totals = totals.where("is_clean")
    rejected_totals = totals.where(~F.col("is_clean"))
    by_hour = roll_up(clean_totals, "hour_of_day")
    largest_borough = top_k(
        _borough_shares(clean_totals, zones),
        order_by_count_desc("trip_count", "borough"),
        1,
    )

    null_subject = F.lit(None)
    row_count = F.coalesce(F.sum("trip_count"), F.lit(0))
    metrics = {
        "raw_rows": totals.select(null_subject, row_count),
        "clean_rows": clean_totals.select(null_subject, row_count),
        "removed_rows": rejected_totals.select(null_subject, row_count),
        "busiest_hour": _get_peak_hour(by_hour, "trip_count").select(
            "hour_of_day", "trip_count"
        ),
        "highest_fare_hour": _get_peak_hour(by_hour, "avg_fare").select(
            "hour_of_day", "avg_fare"
        ),
        "top_pickup_zone": top_zone_report(clean_totals, zones, 1).select(
            "zone", "pickup_count"
        ),
        "largest_borough_share": largest_borough.select("borough", "share_pct"),
    }
    cast_exprs = F.col("subject").cast("string"), F.col("value").cast("double")
    return reduce(
        DataFrame.union,
        [
            df.toDF("subject", "value").select(F.lit(name).alias("figure"), *cast_exprs)
            for name, df in metrics.items()
        ],
    )


def trip_pattern_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute counts and means by borough, zone and hour with subtotals; `grain` identifies the grouping set."""
    labels = {"borough": "borough", "zone": "zone", "hour_of_day": "hour"}
    grain = F.concat_ws(
        "_", *[F.when(F.grouping(name) == 0, label) for name, label in labels.items()]
    )
    return (
        with_pickup_names(trip_totals(trips, "pulocationid", "hour_of_day"), zones)
        .groupingSets(PATTERN_GROUPING_SETS, *labels)
        .agg(
            F.when(grain == "", "all").otherwise(grain).alias("grain"),
            *sum_exprs(*TOTAL_COLUMNS)
        )
        .select(
            "grain", *labels, "trip_count", *mean_exprs("fare", "distance", "duration")
        )
    )
