"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterdeck.llm.neighbours import Codebooks, build_index, depth_for_recall, search
from tests.llm.corpora import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            index for index in np.argsort(-scores, kind="stable") if index != query_id
        ][:k]
        yield from (
            (query_id, rank, index, scores[index])
            for rank, index in enumerate(top_k, start=1)
        )


def test_traversal_orders_all_cells_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    assert (
        list(codebooks.traverse(query))
        == np.argsort(np.add.outer(*codebooks.distances(query)).ravel()).tolist()
    )


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 4000)] + 0.4 * rng.normal(
        size=(4000, 16)
    )
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_size=1000, shard_rows=500)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    depth = depth_for_recall(index, queries_df, k=10, trials=50)
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in search(index, queries_df, 10, depth).collect()
    }
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(vectors, range(0, 4000, 20), 10)
    }
    assert len(index) == 4000 and depth < 1000
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_exhaustive_search_is_exact_with_ties_duplicates_and_invalid_rows(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("meterdeck.llm.neighbours._QUERIES_PER_TASK", 16)
    vectors = np.random.default_rng(2).normal(size=(300, 5)).round(0) + 0.1
    vectors[::3] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0],
        *([1.0] * 4 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    invalid_rows = [
        (1000 + 7 * index, vector) for index, vector in enumerate(invalid_vectors)
    ] + [(None, [9.0] * 5)]
    rows = [*enumerate(vectors.tolist()), (7, vectors[7].tolist()), *invalid_rows]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"vector": F.lit(1), "cell": F.lit(2)}
    )
    index = build_index(vectors_df, shard_rows=64)
    actual = (
        search(index, vectors_df.where("vec_id % 7 = 0"), 6, len(index))
        .drop("cell")
        .collect()
    )
    assert sorted(actual) == list(brute_force(vectors, range(0, 300, 7), 6))


def test_float_vectors_are_stored_as_floats_and_scored_as_doubles(spark):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(400, 6))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    index = build_index(vectors_df, shard_rows=150)
    actual = (
        search(index, vectors_df.where("vec_id % 20 = 0"), 5, len(index))
        .drop("cell")
        .collect()
    )
    assert ("vector", "array<float>") in index.entries.dtypes
    assert sorted(actual) == list(brute_force(vectors, range(0, 400, 20), 5))


def test_duplicate_rows_do_not_exhaust_search_depth(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 4)).tolist()
    vectors_df = make_df(
        spark, [*enumerate(vectors), *[(200, [50.0] * 4)] * 500], VECTOR_SCHEMA
    )
    index = build_index(vectors_df)
    assert len(index) == 201
    assert sorted(
        row.rank
        for row in search(index, vectors_df.where("vec_id = 200"), 10, 11).collect()
    ) == [*range(1, 11)]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = np.arange(1.0, count + 1).reshape(-1, 1)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    actual = (
        search(index, vectors_df, 20, depth_for_recall(index, vectors_df, 20))
        .drop("cell")
        .collect()
    )
    assert sorted(actual) == list(brute_force(vectors, range(count), 20))
