"""Connected components, computed on Spark for an edge table or locally for a small graph within a task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import tasks
from meterdeck.operators.joins import join_salted
from meterdeck.sources import files
from meterdeck.sources.scratch import temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge table to `root`, the smallest id in its component. Roots get no row.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The edge
    table never grows, and the number of iterations is roughly logarithmic in the length of the longest path.
    """
    spark = input_edges.sparkSession
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    with temporary_folder(spark, "components") as temp_dir:
        for iteration in count():
            # Write to Parquet for accurate size statistics. A checkpoint would inherit an estimate that each
            # join multiplies.
            path = files.join(temp_dir, str(iteration))
            edges.where(F.col("node") != F.col("root")).distinct().write.parquet(path)
            edges = spark.read.schema(edges.schema).parquet(path)
            if _is_star_forest(edges):
                return tasks.checkpoint_and_clean_shuffle(edges)
            edges = _small_star(tasks.checkpoint_and_clean_shuffle(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_larger") == 1) & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_salted(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_salted(edges, _min_neighbours(edges, "node"), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def local_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest id in each node's component, given the edges (`left[i]`, `right[i]`)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
