"""Test bin completion against exhaustive search, and packed sequences against the source documents' token IDs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterdeck.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from meterdeck.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meterdeck.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count using a bitmask DP that minimises (bin count, last bin load) per subset."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        options = [
            (dp[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in options
            )
        )
    return dp[-1][0]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40) | st.integers(8, 20), max_size=10))
def test_small_groups_are_packed_optimally(sizes):
    bins = pack_by_bin_completion(sizes, 40)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 40 for bin_items in bins)
    assert len(bins) == optimal_bin_count(sizes, 40)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        sizes = [rng.randint(20, 50) for _ in range(9)]
        assert len(pack_by_bin_completion(sizes, 100)) == optimal_bin_count(sizes, 100)
        n_improved += len(pack_by_bin_completion(sizes, 100)) < len(
            best_fit_decreasing(sizes, 100)
        )
    assert n_improved > 10


def test_large_group_uses_fewer_bins_than_best_fit():
    sizes = np.random.default_rng(0).integers(300, 1800, 3000).tolist()
    assert (
        len(pack_by_bin_completion(sizes, 4096))
        <= 1.005 * sum(sizes) / 4096
        < len(best_fit_decreasing(sizes, 4096))
    )


def test_sequences_contain_each_token_once_without_gaps(spark):
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, random_text(rng, 9000)]
    docs_df = documents(spark, texts).withColumn("length", F.lit("clash"))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, vocabulary, 128), 128, group_size=100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    pieces = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    n_tokens = 0
    for row in pieces:
        assert row.start == 128 * row.piece == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        n_tokens += row.length
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 1] for text in texts
    ]
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 128
    )
    n_best_fit_bins = len(best_fit_decreasing([row.length for row in pieces], 128))
    assert len(sequences) <= 1.01 * n_best_fit_bins
    assert (
        pack_pieces(packed_df, 128).select("sequence_id").distinct().count()
        <= n_best_fit_bins
    )


def test_handles_duplicate_pieces_and_column_name_collisions(spark):
    pieces_df = make_df(
        spark,
        [(None, 5, "x", "y")] * 4,
        "doc_id long, length int, item string, offset string",
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert sorted((row.item, row.offset) for row in packed) == [
        ("x", 0),
        ("x", 0),
        ("x", 5),
        ("x", 5),
    ]
    assert len({row.sequence_id for row in packed}) == 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(length,)], "length int"), 10)


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), Vocabulary.load("word_bpe_49k.json", 1)
            )
        ).collect()
        == []
    )
