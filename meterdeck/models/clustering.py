"""Cluster pickup locations by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.operators.totals import trip_totals
from meterdeck.sources.scratch import materialize

MAX_ITERATIONS = 1000
MAX_STARTS = 20


def hourly_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Compute the share of pickups in each hour of the day for each location with at least `min_trips` pickups."""
    counts_by_hour = F.col("by_hour")
    pickup_count = F.col("pickup_count")
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(counts_by_hour[hour], F.lit(0)) / pickup_count,
    )
    return (
        trip_totals(trips, "pulocationid", "hour_of_day")
        .groupBy("pulocationid")
        .agg(
            F.sum("trip_count").alias("pickup_count"),
            F.map_from_entries(
                F.collect_list(F.struct("hour_of_day", "trip_count"))
            ).alias("by_hour"),
        )
        .where(pickup_count >= min_trips)
        .select("pulocationid", pickup_count, shares.alias("hour_shares"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Run k-means to convergence and add `cluster_id`, numbered in order of each cluster's smallest location id."""
    # Random initialization depends on row order, so sort for reproducible results.
    profiles = materialize(profiles.orderBy("pulocationid"))
    num_clusters = min(k, profiles.select("hour_shares").distinct().count())
    if num_clusters <= 1:
        return profiles.withColumn("cluster_id", F.lit(0))

    vectors = profiles.withColumn("features", array_to_vector("hour_shares"))
    # Lloyd's algorithm can end with an empty cluster; retry with a new seed when it does.
    for attempt_seed in range(seed, seed + MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=attempt_seed, tol=1e-9, maxIter=MAX_ITERATIONS
        ).fit(vectors)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not converge in {MAX_ITERATIONS} iterations"
            )
        assignments = model.transform(vectors)
        clusters = (
            assignments.groupBy("prediction")
            .agg(F.min("pulocationid").alias("smallest"))
            .collect()
        )
        if len(clusters) == num_clusters:
            ordered_labels = [
                cluster.prediction
                for cluster in sorted(clusters, key=lambda row: row.smallest)
            ]
            cluster_id = (
                F.array_position(F.lit(ordered_labels), F.col("prediction")) - 1
            )
            return assignments.select(
                *profiles.columns, cluster_id.cast("int").alias("cluster_id")
            )
    raise RuntimeError(f"k-means left a cluster empty in all of {MAX_STARTS} starts")
