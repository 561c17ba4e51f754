"""The city as a graph of locations joined by routes.

Trips are scanned once and reduced to one row per route. The iterations are joins on that table, with
their state checkpointed, so a lost executor costs a few steps at most.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.operators.joins import broadcast_if_small
from meterdeck.operators.ranking import share_within
from meterdeck.operators.routes import location_traffic
from meterdeck.operators.totals import mean, trip_totals
from meterdeck.schema import ROUTE_KEY
from meterdeck.sources.scratch import materialize

ROUTES_PER_TASK = 500_000
STEPS_PER_CHECKPOINT = 6


def zone_flow_rank(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Each location's weighted PageRank: where a cab that follows riders spends its time in the long run.

    With probability `follow` the cab takes a random trip from where it is. Otherwise, or if no trip
    starts there, it jumps to a random location. Steps repeat until the scores, taken together, move
    by less than `tolerance` between two checkpoints.
    """
    chance = (follow * share_within("trip_count", "pulocationid")).alias("chance")
    routes = materialize(
        trip_totals(trips, *ROUTE_KEY).select(*ROUTE_KEY, "trip_count", chance)
    )
    leaving = broadcast_if_small(
        routes.select(
            F.col("pulocationid").alias("locationid"), "dolocationid", "chance"
        )
    )
    tasks = math.ceil(routes.count() / ROUTES_PER_TASK)

    locations = materialize(location_traffic(routes))
    size, origins = locations.agg(
        F.count("*"), F.count_if(F.col("pickup_count") > 0)
    ).first()
    score = F.col("flow_score")
    ranked = locations.withColumn("flow_score", F.lit(1 / max(size, 1)))
    at_origins = origins / max(size, 1)
    moved = float(size > 0)

    while moved > tolerance:
        # The share of cabs that jump is held fixed between checkpoints, which saves a job per step.
        # Scaling the scores back to a sum of 1 afterwards leads to the same limit.
        jumps = locations.select(
            "locationid", F.lit((1 - follow * at_origins) / size).alias("flow_score")
        )
        scores = ranked
        for _ in range(STEPS_PER_CHECKPOINT):
            rides = scores.join(leaving, "locationid").select(
                "dolocationid", score * F.col("chance")
            )
            scores = (
                jumps.union(rides)
                .coalesce(tasks)
                .groupBy("locationid")
                .agg(F.sum(score).alias("flow_score"))
            )

        stepped = materialize(
            ranked.withColumnRenamed("flow_score", "before").join(scores, "locationid")
        )
        total, at_origins, moved = stepped.agg(
            F.sum(score),
            F.sum(F.when(F.col("pickup_count") > 0, score)) / F.sum(score),
            F.sum(F.abs(score - F.col("before"))),
        ).first()
        ranked = stepped.drop("before").withColumn("flow_score", score / total)
    return ranked


def fastest_zone_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """The shortest travel time between all connected locations, chaining routes with `min_trips` or more.

    Each step extends only the paths that the step before improved, and the search ends when none is.
    """
    pair = ["from_locationid", "to_locationid"]
    links = materialize(
        trip_totals(trips, *ROUTE_KEY)
        .where(
            (F.col("pulocationid") != F.col("dolocationid"))
            & (F.col("trip_count") >= min_trips)
        )
        .select(*ROUTE_KEY, mean("duration"))
        .toDF(*pair, "direct_minutes")
    )
    onward = broadcast_if_small(
        links.toDF("to_locationid", "next_locationid", "leg_minutes")
    )
    tasks = trips.sparkSession.sparkContext.defaultParallelism

    paths = links.withColumns(
        {"best_minutes": F.col("direct_minutes"), "improved": F.lit(True)}
    )
    while not paths.where("improved").isEmpty():
        # The join multiplies its input, so spread the paths by hand instead of by their size.
        extended = (
            paths.where("improved")
            .repartition(tasks, "from_locationid")
            .join(onward, "to_locationid")
            .where(F.col("from_locationid") != F.col("next_locationid"))
            .select(
                "from_locationid",
                F.col("next_locationid").alias("to_locationid"),
                (F.col("best_minutes") + F.col("leg_minutes")).alias("offer"),
            )
        )
        known = F.min("best_minutes")
        offered = F.min("offer")
        paths = materialize(
            paths.unionByName(extended, allowMissingColumns=True)
            .groupBy(*pair)
            .agg(
                F.least(known, offered).alias("best_minutes"),
                F.min("direct_minutes").alias("direct_minutes"),
                (known.isNull() | (offered < known)).alias("improved"),
            )
        )
    return paths.select(*pair, "best_minutes", "direct_minutes")
