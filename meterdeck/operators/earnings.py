"""Earnings by location and hour, tip rates, and fares by distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.functions.numeric import finite_or_zero, is_finite
from meterdeck.operators.ranking import total_over
from meterdeck.operators.totals import mean, sum_exprs, trip_totals, with_pickup_names


def zone_hour_earnings(trips: DataFrame) -> DataFrame:
    """Aggregate fares plus tips by pickup location and hour: total, per occupied hour and per mile."""
    earnings = F.sum(F.col("fare_amount") + finite_or_zero(F.col("tip_amount")))
    return trips.groupBy("pulocationid", "hour_of_day").agg(
        F.count("*").alias("trip_count"),
        earnings.alias("earnings"),
        (60 * earnings / F.sum("trip_duration_mins")).alias("earnings_per_hour"),
        (earnings / F.sum("trip_distance")).alias("earnings_per_mile"),
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize tip frequency and size by pickup borough and payment type, excluding null and non-finite tips."""
    tip = F.col("tip_amount")
    by_location = (
        trips.where(is_finite(tip))
        .groupBy("pulocationid", "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(tip > 0).alias("tipped_count"),
            *sum_exprs("tip_amount", "fare_amount"),
        )
    )
    return (
        with_pickup_names(by_location, zones)
        .groupBy("borough", "payment_type")
        .agg(
            *sum_exprs("trip_count", "tipped_count"),
            (F.sum(tip) / F.sum("trip_count")).alias("avg_tip"),
            (F.sum(tip) / F.sum("fare_amount")).alias("tip_rate"),
        )
    )


def fare_by_distance_band(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares into one-mile bands. The distance validation rule limits this to 100 bands."""
    bands = trip_totals(trips, F.floor("trip_distance").cast("int").alias("mile_band"))
    cumulative_trips = F.sum("trip_count").over(Window.orderBy("mile_band"))
    return bands.select(
        "mile_band",
        "trip_count",
        mean("fare"),
        (F.col("fare_sum") / F.col("distance_sum")).alias("fare_per_mile"),
        (cumulative_trips / total_over("trip_count")).alias("cumulative_share"),
    )
