"""Pickup demand by location and time: hotspots, seasonality, trends and spikes.

Each operator first aggregates trips by location and period. Window functions run over these aggregates,
whose size depends on the zone lookup and date range rather than on trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.functions.clock import timestamp_at_hour, day_of_week, month_of
from meterdeck.functions.rules import Limits, is_clean
from meterdeck.operators.cleaning import clean_trips, with_derived_columns
from meterdeck.operators.deliveries import delivery_months
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.ranking import (
    order_by_count_desc,
    share_within,
    top_k_per_group,
    total_over,
)
from meterdeck.operators.totals import mean, roll_up, trip_totals, with_pickup_names
from meterdeck.schema import PICKUP_TIME
from meterdeck.sources.scratch import materialize

HOURS_PER_WEEK = 7 * 24


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` busiest zones in each borough, with their share of the borough's pickups."""
    counts = roll_up(
        with_pickup_names(trip_totals(trips, "pulocationid"), zones), "borough", "zone"
    ).select(
        "borough",
        "zone",
        F.col("trip_count").alias("pickup_count"),
        share_within("trip_count", "borough").alias("borough_share"),
    )
    top_zones = top_k_per_group(
        counts, ["borough"], order_by_count_desc("pickup_count", "zone"), k
    )
    return top_zones.select(
        "borough", "position", "zone", "pickup_count", "borough_share"
    )


def top_zones_per_hour(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` busiest zones per hour. `lift` is a zone's share of that hour divided by its all-day share."""
    location_totals = with_pickup_names(
        trip_totals(trips, "pulocationid", "hour_of_day"), zones
    )
    counts = materialize(
        location_totals.groupBy("hour_of_day", "zone", "borough").agg(
            F.sum("trip_count").alias("pickup_count")
        )
    )
    all_day_share = (
        total_over("pickup_count", "zone", "borough")
        / counts.agg(F.sum("pickup_count")).scalar()
    )
    with_lift = counts.withColumn(
        "lift", share_within("pickup_count", "hour_of_day") / all_day_share
    )
    top_zones = top_k_per_group(
        with_lift,
        ["hour_of_day"],
        order_by_count_desc("pickup_count", "zone", "borough"),
        k,
    )
    return top_zones.select(
        "hour_of_day", "position", "zone", "borough", "pickup_count", "lift"
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Return trip count and mean fare for all 168 hours of the week, including hours with no trips. Monday is day 1."""
    join_keys = ["day_of_week", "hour_of_day"]
    grid = trips.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    totals = trip_totals(
        trips, day_of_week(PICKUP_TIME).alias("day_of_week"), "hour_of_day"
    )
    return (
        grid.join(totals, join_keys, "left")
        .select(*join_keys, "trip_count", mean("fare"))
        .fillna({"trip_count": 0})
    )


def daily_borough_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return daily trips and fares per borough, with the 7-day moving average of trips and the count a week earlier."""
    location_totals = trip_totals(
        trips, "pulocationid", F.to_date(PICKUP_TIME).alias("pickup_date")
    )
    daily_totals = roll_up(
        with_pickup_names(location_totals, zones), "borough", "pickup_date"
    )
    date_window = Window.partitionBy("borough").orderBy(F.unix_date("pickup_date"))
    sum_trips_over = F.sum("trip_count").over
    return daily_totals.select(
        "borough",
        "pickup_date",
        "trip_count",
        "fare_sum",
        (sum_trips_over(date_window.rangeBetween(-6, 0)) / 7).alias("avg_trips_7d"),
        F.coalesce(sum_trips_over(date_window.rangeBetween(-7, -7)), F.lit(0)).alias(
            "trips_week_before"
        ),
    )


def zone_month_over_month(
    raw: DataFrame, zones: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compare pickups and rank between consecutive deliveries for every location in `zones`.

    Takes raw rows so that a delivery with no clean trips still appears with zero counts.
    """
    counts = materialize(
        with_derived_columns(raw)
        .groupBy(F.col("pulocationid").alias("locationid"), "file_month")
        .agg(F.count_if(is_clean(limits)).alias("pickup_count"))
    )
    months = F.lit(delivery_months(counts)).cast("array<date>")
    grid = zones.select("locationid", F.explode(months).alias("file_month"))
    rank_window = Window.partitionBy("file_month").orderBy(F.desc("pickup_count"))
    lag_window = Window.partitionBy("locationid").orderBy("file_month")
    previous_count = F.col("previous_count")
    return (
        grid.join(counts, ["locationid", "file_month"], "left")
        .fillna({"pickup_count": 0})
        .withColumn("month_rank", F.rank().over(rank_window))
        .withColumn("previous_count", F.lag("pickup_count").over(lag_window))
        .withColumn("previous_rank", F.lag("month_rank").over(lag_window))
        .withColumn(
            "growth",
            F.try_divide(F.col("pickup_count") - previous_count, previous_count),
        )
    )


def demand_spikes(
    raw: DataFrame, min_pickups: int = 5, factor: int = 3, limits: Limits = Limits()
) -> DataFrame:
    """Return the hours in which a location's pickups exceed `factor` times its baseline.

    The baseline is the mean for that hour over all other dates with the same weekday in the delivered months.
    """
    month = month_of("file_month")
    calendar = materialize(
        raw.select(month.alias("file_month"))
        .distinct()
        .select(F.explode(F.sequence(month, F.last_day(month))).alias("pickup_date"))
        .withColumn("weekday", day_of_week("pickup_date"))
        .withColumn("other_dates", F.count("*").over(Window.partitionBy("weekday")) - 1)
    )
    counts = (
        clean_trips(raw, limits)
        .groupBy(
            "pulocationid", F.to_date(PICKUP_TIME).alias("pickup_date"), "hour_of_day"
        )
        .agg(F.count("*").alias("pickup_count"))
    )
    pickups = F.col("pickup_count")
    other_pickups = F.col("other_pickups")
    other_dates = F.col("other_dates")
    return (
        join_lookup(counts, calendar, ["pickup_date"])
        .withColumn(
            "other_pickups",
            total_over("pickup_count", "pulocationid", "weekday", "hour_of_day")
            - pickups,
        )
        .where(
            (pickups >= min_pickups) & (pickups * other_dates > factor * other_pickups)
        )
        .select(
            "pulocationid",
            timestamp_at_hour(F.col("pickup_date"), F.col("hour_of_day")).alias(
                "hour_start"
            ),
            "pickup_count",
            (other_pickups / other_dates).alias("usual_count"),
        )
    )
