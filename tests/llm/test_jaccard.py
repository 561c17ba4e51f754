"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterdeck.llm import jaccard
from meterdeck.llm.components import connected_components
from meterdeck.llm.jaccard import (
    jaccard_components,
    keep_one_per_component,
    intersection_sizes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text, words


def brute_force(texts, width, threshold):
    min_similarity = Fraction(str(threshold))
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and Fraction(len(a & b), len(a | b)) >= min_similarity
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


def generate_near_duplicates(seed, count):
    """Generate lightly edited copies of earlier texts, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    footer = words(rng, 10)
    texts = [words(rng, rng.randint(20, 120)) + footer for _ in range(6)]
    while len(texts) < count:
        variant = list(rng.choice(texts[:1] * len(texts) + texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            position = rng.randrange(len(variant))
            variant[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 1)
            )
        texts.append(variant)
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "ÉA b",
        "Éa B",
        "éa b",
        "ha " * 5000,
        "ha " * 7,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_components_and_edge_counts_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(width, 160)
    actual_df = jaccard_components(
        documents(spark, texts), width, threshold, tile_rows=32, chunk_bytes=10_000
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force(
        texts, width, threshold
    )


def test_large_clusters_without_broadcasts(spark, without_broadcasts):
    rng = random.Random(0)
    base = random_text(rng, 60)
    texts = (
        [base] * 100
        + [f"{base} {random_text(rng, rng.randint(1, 12))}" for _ in range(100)]
        + [random_text(rng, 9000)]
    )
    actual_df = jaccard_components(
        documents(spark, texts), 3, 0.9, tile_rows=32, chunk_bytes=10_000
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force(texts, 3, 0.9)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    base = words(rng, 150)
    texts = [
        " ".join([*base[: index % 150], f"edit{index}", *base[index % 150 :]])
        for index in range(900)
    ]
    tiles, make_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard, "_tiles", lambda *args: tiles.append(make_tiles(*args)) or tiles[0]
    )
    actual_df = jaccard_components(documents(spark, texts), 3, 0.9, tile_rows=32)
    assert set(actual_df.select("component_id", "n_links").collect()) == {(0, 899)}
    assert tiles[0].where("lower > 0").isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    actual = sorted(jaccard_components(documents(spark, texts), 1, 0.9).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_deduplication_keeps_min_id_per_component(spark):
    texts = generate_near_duplicates(7, 160)
    deduped_df = keep_one_per_component(documents(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[2] for row in brute_force(texts, 5, 0.8)}
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (None, "same text"),
        (3, None),
        (4, None),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"row": F.lit(7), "component_id": F.lit(9)}
    )
    actual = sorted(map(tuple, jaccard_components(docs_df).collect()), key=str)
    assert actual == [
        (1, 1, 1, 2),
        (1, 1, 1, 2),
        (2, 1, 1, 2),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (None, 1, None, 0),
    ]
    deduped = sorted(map(tuple, keep_one_per_component(docs_df).collect()), key=str)
    assert deduped == [
        (1, "same text", 7, 9),
        (3, None, 7, 9),
        (4, None, 7, 9),
        (None, "same text", 7, 9),
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_intersection_sizes_combine_dense_and_sparse_columns(monkeypatch):
    monkeypatch.setattr("meterdeck.llm.jaccard._PANEL_CELLS", 500)
    rng = random.Random(2)
    sets = [
        {*rng.sample(range(12), 6), *rng.sample(range(4000), rng.randint(0, 60))}
        for _ in range(150)
    ]
    left_mask = np.arange(150) % 3 == 0
    expected = np.array([[len(a & b) for b in sets] for a in sets])
    column = pa.chunked_array([[list(members) for members in sets]])
    assert (
        intersection_sizes(column, left_mask, ~left_mask)
        == expected[left_mask][:, ~left_mask]
    ).all()


def test_connected_components_converge_on_long_chains(spark):
    nodes = random.Random(3).sample(range(-50, 50), 100)
    chains = [nodes[:70], nodes[70:]]
    edges_df = make_df(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a long, b long",
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
