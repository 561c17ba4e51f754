"""Fleet utilization: wait time until the next pickup and peak concurrent trips.

Both metrics compare trips that are close in time. Sorting pickup and drop-off events within short
time buckets avoids a self-join. After events are aggregated by timestamp, the number of rows per minute
is bounded by the timestamp resolution, regardless of trip volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.functions.clock import duration, periods_since_epoch, seconds_between
from meterdeck.operators.joins import join_lookup
from meterdeck.operators.routes import explode_trip_endpoints
from meterdeck.operators.running import RunningAggregate, fits_in_window
from meterdeck.sources.scratch import materialize

ONE_MINUTE = timedelta(minutes=1)


def _dropoffs_with_next_pickup(trips: DataFrame, horizon: timedelta) -> DataFrame:
    """Return drop-off times with their `events` count and the location's `next_pickup`, exact within `horizon`.

    Events are grouped into time buckets of length `horizon`. The next pickup within the horizon is either later
    in the same bucket or the first of the next, so each bucket's first pickup is copied to the previous bucket.
    """
    time = F.col("time")
    is_pickup = F.col("is_pickup")
    pickup_time = F.when(is_pickup, time)
    bucket_keys = ["locationid", "period"]
    events = explode_trip_endpoints(trips).withColumn(
        "period", periods_since_epoch(time, horizon)
    )
    buckets = materialize(
        events.groupBy(*bucket_keys).agg(
            F.count("*").alias("size"), F.min(pickup_time).alias("time")
        )
    )
    lookahead_pickups = buckets.where(time.isNotNull()).select(
        "locationid",
        (F.col("period") - 1).alias("period"),
        time,
        F.lit(True).alias("is_pickup"),
    )
    events = events.unionByName(lookahead_pickups)

    next_pickup_agg = RunningAggregate(
        bucket_keys, [time.desc(), is_pickup.desc()], F.min, {"next_pickup": "pickup"}
    )
    if fits_in_window(buckets.agg(F.max("size")).first()[0]):
        enriched = next_pickup_agg.over_small_groups(
            events.withColumn("pickup", pickup_time)
        ).withColumn("events", F.lit(1))
    else:
        counts = events.groupBy(*events.columns).agg(F.count("*").alias("events"))
        enriched = next_pickup_agg.over_slices(
            counts.withColumn("pickup", pickup_time),
            -periods_since_epoch(time, ONE_MINUTE),
        )
    return enriched.where(~is_pickup)


def wait_for_next_pickup(
    trips: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count drop-offs followed by a pickup within `max_wait` and average the wait, per location and hour."""
    time = F.col("time")
    next_pickup = F.col("next_pickup")
    matched = F.when(
        next_pickup <= time + duration(max_wait), F.col("events")
    ).otherwise(0)
    return (
        _dropoffs_with_next_pickup(trips, max_wait)
        .groupBy(
            F.col("locationid").alias("dolocationid"),
            F.hour(time).alias("dropoff_hour"),
        )
        .agg(
            F.sum("events").alias("dropoff_count"),
            F.sum(matched).alias("matched_count"),
            F.try_divide(
                F.sum(matched * seconds_between(time, next_pickup)), F.sum(matched)
            ).alias("avg_wait_secs"),
        )
    )


def _pickup_and_net_change_aggs() -> list[Column]:
    is_pickup = F.col("is_pickup")
    return [
        F.count_if(is_pickup).alias("pickups"),
        F.sum(F.when(is_pickup, 1).otherwise(-1)).alias("change"),
    ]


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that could contain a daily peak, with the number of active trips at the start of each.

    For a minute with a pickup, peak concurrency is at least its closing count and at most its opening count
    plus its pickups. A minute is pruned if its upper bound is below that day's highest lower bound.
    """
    pickup_date = F.to_date(F.min("time")).alias("pickup_date")
    by_minute = materialize(
        events.groupBy("minute").agg(pickup_date, *_pickup_and_net_change_aggs())
    )
    concurrency = RunningAggregate(
        [], [F.asc("minute")], F.sum, {"closing": "change"}
    ).over(by_minute)
    day_window = Window.partitionBy("pickup_date")
    return (
        concurrency.where(F.col("pickups") > 0)
        .withColumns(
            {
                "opening": F.col("closing") - F.col("change"),
                "trip_count": F.sum("pickups").over(day_window),
                "surely_reached": F.max("closing").over(day_window),
            }
        )
        .where(F.col("opening") + F.col("pickups") >= F.col("surely_reached"))
        .select("minute", "pickup_date", "opening", "trip_count")
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent trips, measured at pickups, and when it first occurs.

    Per-minute counts prune most of the day; only the remaining minutes are evaluated at microsecond resolution.
    """
    events = explode_trip_endpoints(trips).withColumn(
        "minute", periods_since_epoch("time", ONE_MINUTE)
    )
    candidates = materialize(_find_peak_candidate_minutes(events))
    by_timestamp = materialize(
        join_lookup(events, candidates, ["minute"])
        .groupBy(*candidates.columns, "time")
        .agg(*_pickup_and_net_change_aggs())
    )
    concurrency = RunningAggregate(
        ["minute"], [F.asc("time")], F.sum, {"gained": "change"}
    ).over(by_timestamp)
    peak_sort_key = F.struct(
        (-F.col("opening") - F.col("gained")).alias("depth"), "time"
    )
    return (
        concurrency.where(F.col("pickups") > 0)
        .groupBy("pickup_date", "trip_count")
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            "pickup_date",
            "trip_count",
            (-F.col("peak.depth")).alias("peak_trips"),
            F.col("peak.time").alias("peak_at"),
        )
    )
