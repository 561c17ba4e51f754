"""Route volume, duration and fare metrics. A route is an ordered pair of pickup and drop-off location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.functions.numeric import HALF_A_CENT
from meterdeck.operators.joins import join_lookup, join_pickup_zone, select_zone_lookup
from meterdeck.operators.quantiles import (
    unpivot_measures,
    quantile,
    rank_values,
    value_at_rank,
)
from meterdeck.operators.ranking import order_by_count_desc, share_within, top_k
from meterdeck.operators.totals import mean, mean_exprs, roll_up, sum_exprs, trip_totals
from meterdeck.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY
from meterdeck.sources.scratch import materialize


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 100) -> DataFrame:
    """The `k` busiest routes with the zone names of both ends; null for an unlisted location."""
    busiest_routes = top_k(
        trip_totals(trips, *ROUTE_KEY), order_by_count_desc("trip_count", *ROUTE_KEY), k
    )
    return (
        busiest_routes.join(
            select_zone_lookup(zones, "pulocationid", "zone", prefix="pickup_"),
            "pulocationid",
            "left",
        )
        .join(
            select_zone_lookup(zones, "dolocationid", "zone", prefix="dropoff_"),
            "dolocationid",
            "left",
        )
        .select(
            "position",
            *ROUTE_KEY,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            *mean_exprs("fare", "duration"),
        )
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by pickup and drop-off borough, with each pair's share of the trips from its origin."""
    borough_keys = ["pickup_borough", "dropoff_borough"]
    enriched_totals = (
        trip_totals(trips, *ROUTE_KEY)
        .join(
            select_zone_lookup(zones, "pulocationid", "borough", prefix="pickup_"),
            "pulocationid",
        )
        .join(
            select_zone_lookup(zones, "dolocationid", "borough", prefix="dropoff_"),
            "dolocationid",
        )
    )
    origin_share = share_within("trip_count", "pickup_borough").alias("origin_share")
    return roll_up(enriched_totals, *borough_keys).select(
        *borough_keys, "trip_count", origin_share, mean("fare")
    )


def location_traffic(totals_by_route: DataFrame) -> DataFrame:
    """Aggregate route totals into `pickup_count` and `dropoff_count` per location."""
    trip_count = F.col("trip_count")
    zero = F.lit(0).cast("long")
    endpoints = F.stack(
        F.lit(2),
        F.col("pulocationid"),
        trip_count,
        zero,
        F.col("dolocationid"),
        zero,
        trip_count,
    )
    return (
        totals_by_route.select(
            endpoints.alias("locationid", "pickup_count", "dropoff_count")
        )
        .groupBy("locationid")
        .agg(*sum_exprs("pickup_count", "dropoff_count"))
    )


def explode_trip_endpoints(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each trip into two rows with `is_pickup`, `locationid`, `time` and `extra_columns`, in one scan."""
    pickup = F.lit(True), F.col("pulocationid"), F.col(PICKUP_TIME)
    dropoff = F.lit(False), F.col("dolocationid"), F.col(DROPOFF_TIME)
    endpoints = [
        F.struct(
            is_pickup.alias("is_pickup"),
            location_id.alias("locationid"),
            time.alias("time"),
        )
        for is_pickup, location_id, time in (pickup, dropoff)
    ]
    return trips.select(F.inline(F.array(*endpoints)), *extra_columns)


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per location and hour of day, showing surpluses and shortages of empty cabs."""
    is_pickup = F.col("is_pickup")
    return (
        explode_trip_endpoints(trips)
        .groupBy("locationid", F.hour("time").alias("clock_hour"))
        .agg(
            F.count_if(is_pickup).alias("pickup_count"),
            F.count_if(~is_pickup).alias("dropoff_count"),
        )
        .withColumn("net_arrivals", F.col("dropoff_count") - F.col("pickup_count"))
    )


def airport_trip_summary(
    trips: DataFrame, zones: DataFrame, service_zone: str = "Airport"
) -> DataFrame:
    """Summarize trips from and to each airport by pickup hour, with their share of that hour's total fares."""
    airports = zones.where(F.col("service_zone") == service_zone)
    endpoints = explode_trip_endpoints(
        trips, "hour_of_day", "fare_amount", "trip_distance", "trip_duration_mins"
    )
    # Every trip has one pickup row and one drop-off row, so each direction sums to the hour's total fares.
    location_summary = trip_totals(
        endpoints, "locationid", "is_pickup", "hour_of_day"
    ).select(
        "locationid",
        F.when(F.col("is_pickup"), "from").otherwise("to").alias("direction"),
        "hour_of_day",
        "trip_count",
        *mean_exprs("fare", "duration"),
        share_within("fare_sum", "hour_of_day", "is_pickup").alias("hour_fare_share"),
    )
    return location_summary.join(airports, "locationid", "left_semi")


def borough_hour_speeds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the median speed per borough and hour, and the share of trips below the borough's all-day median.

    Cleaned speeds have two decimals and an upper limit, so each median covers at most 10,000 distinct values.
    """
    speed_counts = (
        join_pickup_zone(trips, zones, ["borough"])
        .groupBy("borough", "hour_of_day", "speed_mph")
        .count()
    )
    median = F.percentile("speed_mph", 0.5, F.col("count"))
    slow_trip_count = F.sum(
        F.when(F.col("speed_mph") < F.col("all_day_median"), F.col("count")).otherwise(
            0
        )
    )
    return (
        speed_counts.withColumn(
            "all_day_median", median.over(Window.partitionBy("borough"))
        )
        .groupBy("borough", "hour_of_day")
        .agg(
            F.sum("count").alias("trip_count"),
            median.alias("median_speed"),
            F.max("all_day_median").alias("all_day_median"),
            (slow_trip_count / F.sum("count")).alias("slow_share"),
        )
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median duration, 90th percentile duration and median fare per route."""
    values = unpivot_measures(trips, ["trip_duration_mins", "fare_amount"], *ROUTE_KEY)
    quantiles = (
        rank_values(values, *ROUTE_KEY, "measure")
        .groupBy(*ROUTE_KEY, "measure")
        .agg(
            F.max("value_count").alias("trips"),
            quantile(0.5).alias("p50"),
            quantile(0.9).alias("p90"),
        )
    )
    is_fare = F.col("measure") == "fare_amount"
    return quantiles.groupBy(*ROUTE_KEY).agg(
        F.max("trips").alias("trip_count"),
        F.max(F.when(~is_fare, F.col("p50"))).alias("p50_duration"),
        F.max(F.when(~is_fare, F.col("p90"))).alias("p90_duration"),
        F.max(F.when(is_fare, F.col("p50"))).alias("p50_fare"),
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    n = F.col("value_count")
    quartiles = materialize(
        rank_values(
            trips.select(*ROUTE_KEY, F.col("fare_amount").alias("value")), *ROUTE_KEY
        )
        .where(n >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.max(n).alias("route_trips"),
            value_at_rank(F.ceil(n / 4)).alias("q1_fare"),
            value_at_rank(F.ceil(3 * n / 4)).alias("q3_fare"),
        )
    )
    fare = F.col("fare_amount")
    q1 = F.col("q1_fare")
    q3 = F.col("q3_fare")
    margin = iqr_multiplier * (q3 - q1) + HALF_A_CENT
    outlier_side = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    trip_columns = [PICKUP_TIME, *ROUTE_KEY, "trip_distance", "fare_amount"]
    return (
        join_lookup(trips.select(*trip_columns), quartiles, ROUTE_KEY)
        .select(
            *trip_columns,
            "route_trips",
            "q1_fare",
            "q3_fare",
            outlier_side.alias("side"),
        )
        .where(F.col("side").isNotNull())
    )


def flat_fare_routes(
    trips: DataFrame, min_trips: int = 20, min_share: float = 0.5
) -> DataFrame:
    """Return the routes in each delivery where more than `min_share` of the trips have the same fare."""
    lowest_modal_fare = F.min(
        F.struct((-F.col("count")).alias("negated_count"), "fare_amount")
    )
    flat_share = -F.col("commonest.negated_count") / F.col("trip_count")
    return (
        trips.groupBy("file_month", *ROUTE_KEY, "fare_amount")
        .count()
        .groupBy("file_month", *ROUTE_KEY)
        .agg(F.sum("count").alias("trip_count"), lowest_modal_fare.alias("commonest"))
        .where((F.col("trip_count") >= min_trips) & (flat_share > min_share))
        .withColumns(
            {"flat_fare": F.col("commonest.fare_amount"), "flat_share": flat_share}
        )
        .drop("commonest")
    )
