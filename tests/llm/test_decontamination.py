"""Test decontamination against brute-force sliding-window scoring. All benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterdeck.llm import tasks
from meterdeck.llm.decontamination import (
    MatchSettings,
    find_contamination,
    flag_contaminated,
    join_within_hamming_radius,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text, words

ITEM_SCHEMA = "item_id long, text string"


def brute_force(texts, items, threshold):
    def get_shingles(tokens):
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    def sum_idf(shingles):
        return sum(
            math.ceil(100 * math.log1p(len(items) / max(counts[shingle], 1)))
            for shingle in shingles
        )

    items = [re.findall(r"\w+", item.upper()) for item in items]
    counts = Counter(shingle for item in items for shingle in get_shingles(item))
    best_scores = {}
    for doc_id, text in enumerate(texts):
        tokens = re.findall(r"\w+", (text or "").upper())
        for item_id, item in enumerate(items):
            target = get_shingles(item)
            windows = [
                get_shingles(tokens[start : start + len(item)])
                for start in range(len(tokens) - len(item) + 1)
            ]
            scores = [
                sum_idf(window & target) / sum_idf(window | target)
                for window in windows
                if window & target
            ]
            if max(scores, default=0) >= threshold:
                best_scores[doc_id, item_id] = max(scores)
    return best_scores


def make_contaminated_corpus():
    rng = random.Random(0)
    prefix = words(rng, 8)
    items = [prefix + words(rng, size) for size in (6, 30, 30, 60, 110)] + [
        words(rng, 3)
    ]
    texts = []
    for _ in range(80):
        passage = list(rng.choice(items))
        for _ in range(rng.choice([0, 1, 1, 3])):
            passage[rng.choice([0, -1, rng.randrange(len(passage))])] = "changed"
        text = f"{random_text(rng, rng.choice([0, 20]))} {rng.choice([' ', ',  ']).join(passage)}!! {random_text(rng, 9)}"
        texts.append(text.upper() if rng.random() < 0.3 else text)
    return [*texts, " ".join(prefix), random_text(rng, 50), *EDGE_CASE_TEXTS], [
        " ".join(item) for item in items
    ]


def matches(spark, texts, items, settings):
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA), settings
    )
    return {(row.doc_id, row.item_id): row.similarity for row in matches_df.collect()}


def test_large_radius_matches_brute_force(spark, without_broadcasts):
    texts, items = make_contaminated_corpus()
    expected = brute_force(texts, items, 0.7)
    assert matches(
        spark, texts, items, MatchSettings(threshold=0.7, radius=47, blocks=16)
    ) == pytest.approx(expected)


def test_benchmark_over_broadcast_limit_avoids_full_corpus_shuffle(
    spark, without_broadcasts, monkeypatch
):
    shuffled_counts, join = [], tasks.join_salted
    monkeypatch.setattr(
        tasks,
        "join_salted",
        lambda df, *args: shuffled_counts.append(df.count()) or join(df, *args),
    )
    rng = random.Random(4)
    item = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 100)} {item}",
        *(random_text(rng, 500) for _ in range(40)),
    ]
    assert matches(spark, texts, [item], MatchSettings()) == {(0, 0): 1}
    assert 26 <= sum(shuffled_counts) < 400


def test_default_radius_finds_all_verbatim_and_most_edited_passages(spark):
    texts, items = make_contaminated_corpus()
    actual = matches(spark, texts, items, MatchSettings())
    expected = brute_force(texts, items, 0.8)
    assert (
        {pair for pair, similarity in expected.items() if similarity == 1}
        < set(actual)
        <= set(expected)
    )
    assert len(actual) >= 0.95 * len(expected)


def test_hamming_join_finds_all_pairs_within_radius(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(13, 17)))
        for _ in range(400)
    ]
    probes = [rng.choice(fingerprints) ^ mask for mask in flip_masks]

    def to_df(values, id_col):
        rows = [
            (index, 9, 1, value - (value >> 63 << 64))
            for index, value in enumerate(values)
        ]
        return make_df(
            spark, rows, f"{id_col} long, n_words int, total long, fingerprint long"
        )

    actual = (
        join_within_hamming_radius(
            to_df(probes, "start"), to_df(fingerprints, "item"), MatchSettings()
        )
        .select("start", "item")
        .collect()
    )
    expected = [
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= 15
    ]
    assert sorted(actual) == expected


def test_handles_edge_case_rows_long_text_and_column_name_collisions(spark):
    rng = random.Random(2)
    item = random_text(rng, 20)
    benchmark_df = make_df(
        spark,
        [
            (5, item),
            (3, item.upper()),
            (3, item),
            (6, None),
            (7, "?!"),
            (None, "b " * 9),
        ],
        ITEM_SCHEMA,
    )
    long_text = f"{random_text(rng, 50_000)} {item}"
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (2, None),
        (3, long_text),
        (4, "b " * 30),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"item_id": F.lit("x"), "words": F.lit("kept")}
    )
    actual = (
        flag_contaminated(docs_df, benchmark_df)
        .select("doc_id", "words", "contaminated", "item_id")
        .collect()
    )
    expected = [
        *[(key, True, 3) for key in (1, 1, None, 3)],
        (1, False, None),
        (2, False, None),
        (4, True, None),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, "kept", *rest) for doc_id, *rest in expected
    )


def test_duplicate_rows_do_not_change_similarity(spark):
    item = words(random.Random(3), 60)
    texts = [
        " ".join(item[:overlap] + [f"x{index}" for index in range(60 - overlap)])
        for overlap in (60, 58, 53, 52, 51, 50)
    ]
    expected = brute_force(texts, [" ".join(item)], 0.8)
    docs_df = make_df(spark, [*enumerate(texts)] * 3, "doc_id long, text string")
    flagged_df = flag_contaminated(
        docs_df,
        make_df(spark, [(0, " ".join(item))], ITEM_SCHEMA),
        MatchSettings(radius=31, blocks=16),
    )
    actual = [row.similarity for row in sorted(flagged_df.collect())]
    assert len(expected) == 2
    assert actual == pytest.approx(
        [expected.get((doc_id, 0), 0) for doc_id in range(len(texts)) for _ in range(3)]
    )


@pytest.mark.parametrize("texts, items", [([], ["an item"]), (["a text"], [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    flagged_df = flag_contaminated(
        documents(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(texts)
