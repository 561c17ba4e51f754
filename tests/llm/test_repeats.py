"""Tests for suffix arrays and repeated byte and word removal, checked against brute-force window counts."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterdeck.llm.arrays import lengths_to_offsets
from meterdeck.llm.repeated_bytes import remove_repeated_bytes
from meterdeck.llm.repeated_words import remove_repeated_words
from meterdeck.llm.suffix_order import sort_suffixes
from tests.llm.corpora import (
    documents,
    make_df,
    random_text,
    generate_overlapping_texts,
)

PARAMETRIZE_REMOVERS = pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_words]
)


def split(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force(sequences, window):
    """Yield the retained elements and removed spans for each sequence."""
    windows = [
        [items[start : start + window] for start in range(len(items) - window + 1)]
        for items in sequences
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    for items, ngrams in zip(sequences, windows):
        removed = np.zeros(len(items), bool)
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                removed[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(items)), removed.__getitem__)
            if is_removed
        ]
        yield [item for item, is_removed in zip(items, removed) if not is_removed], [
            (run[0], run[-1] + 1) for run in runs
        ]


def check(spark, remove, texts, window, chunk_bytes):
    by_word = remove is remove_repeated_words
    sequences = [split(text) if by_word else (text or "").encode() for text in texts]
    rows = sorted(remove(documents(spark, texts), window, chunk_bytes).collect())
    assert len(rows) == len(texts)
    for row, text, items, (retained, spans) in zip(
        rows, texts, sequences, brute_force(sequences, window)
    ):
        assert [tuple(span) for span in row.removed_spans] == spans
        assert list(split(row.text) if by_word else row.text or b"") == retained
        assert (row[2], row.n_removed, row.text is None) == (
            len(items),
            len(items) - len(retained),
            text is None,
        )
        assert spans or not by_word or row.text == text


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_prefix_free_parsing_builds_suffix_array(texts, trigger, modulus):
    texts = [text.encode() for text in [*texts, texts[0] * 3, "abab"]]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_array = sort_suffixes(data, offsets, np.arange(len(data)), trigger, modulus)
    assert [suffixes[index] for index in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize(
    "remove, window, passage_words, chunk_bytes",
    [
        (remove_repeated_bytes, 200, 40, 20_000),
        (remove_repeated_bytes, 31, 8, 1500),
        (remove_repeated_words, 35, 35, 8000),
        (remove_repeated_words, 8, 8, 1500),
    ],
)
def test_removes_exactly_the_repeated_windows(
    spark, remove, window, passage_words, chunk_bytes
):
    check(
        spark,
        remove,
        generate_overlapping_texts(window, 150, passage_words),
        window,
        chunk_bytes,
    )


@pytest.mark.parametrize(
    "remove, window", [(remove_repeated_bytes, 60), (remove_repeated_words, 11)]
)
def test_handles_frequent_passage_and_very_long_document(
    spark, without_broadcasts, remove, window
):
    rng = random.Random(1)
    common = random_text(rng, 8)
    endings = [random_text(rng, 6) for _ in range(200)]
    texts = [
        f"{random_text(rng, rng.randint(0, 7))} {common} {rng.choice(endings)}"
        for _ in range(300)
    ]
    check(
        spark, remove, [*texts, f"{random_text(rng, 20_000)} {texts[0]}"], window, 1000
    )


def test_detects_repeat_when_first_occurrence_of_block_differs(spark):
    texts = ["a b c", "x y a b c", "p x y a b c", "a b c d", "a b c d"]
    n_removed = [
        row.n_removed
        for row in sorted(
            remove_repeated_words(documents(spark, texts), 5, 10).collect()
        )
    ]
    assert n_removed == [0, 5, 5, 0, 0]


@PARAMETRIZE_REMOVERS
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, remove):
    rows = [(1, "k l m n"), (1, "k l m n"), (None, "opq")]
    colliding_cols = {
        name: F.lit(name) for name in ("row", "chunk", "a.b", "N_REMOVED")
    }
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {**colliding_cols, "at": F.timestamp_seconds(F.lit(5))}
    )
    result = remove(docs, 4)
    assert result.columns[:6] == ["doc_id", "text", "row", "chunk", "a.b", "at"]
    actual = Counter(
        (row.doc_id, len(row.text), row.chunk, row["a.b"], row.at.timestamp())
        for row in result.collect()
    )
    assert actual == {(1, 0, "chunk", "a.b", 5): 2, (None, 3, "chunk", "a.b", 5): 1}


@PARAMETRIZE_REMOVERS
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_null_or_empty_text(spark, remove, texts):
    assert [row.n_removed for row in remove(documents(spark, texts)).collect()] == [
        0
    ] * len(texts)
