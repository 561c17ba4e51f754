"""Tests for tokenization against the `tokenizers` library, and for grammar and token file round trips."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from meterdeck.llm.grammar import Grammar, compress
from meterdeck.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from meterdeck.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
FRAGMENTS = [
    *SPACES,
    *"\u0301aZ7.,!'é×÷ßΣ東😀",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def loaded(name):
    vocabulary = Vocabulary.load(name, end_id=2)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


def expected_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    vocabulary, tokenizer = loaded(name)
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [expected_ids(tokenizer, text) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(loaded("byte_bpe_50k.json")[0].definition)
    tokenizer.normalizer = normalizers.Strip()
    ids, _ = Vocabulary(tokenizer.to_str(), 2).encode(pa.array(["three small words"]))
    assert ids.tolist() == expected_ids(tokenizer, "three small words")


def test_special_tokens_can_be_encoded_as_plain_text():
    text = pa.array(["<|endoftext|>"])
    assert len(Vocabulary.load("byte_bpe_50k.json", 2).encode(text)[0]) == 2
    assert (
        len(
            Vocabulary.load("byte_bpe_50k.json", 2, specials_as_text=True).encode(text)[
                0
            ]
        )
        > 2
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 70_000]), max_size=80),
    st.integers(1, 9),
    st.integers(2, 4),
    st.data(),
)
def test_deserialized_grammar_decodes_any_range(pattern, repeats, min_count, data):
    ids = pattern * repeats
    grammar = Grammar.from_bytes(compress(np.array(ids, ID_TYPE), min_count).to_bytes())
    assert grammar.decode().tolist() == ids
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode(start, stop).tolist() == ids[start:stop]
    pair_counts = Counter(
        pair
        for pair in zip(grammar.sequence, grammar.sequence[1:])
        if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < min_count


def test_grammar_compresses_repeats_and_detects_truncation():
    content = compress(
        np.tile(np.random.default_rng(0).integers(0, 50_000, 500), 200)
    ).to_bytes()
    assert len(content) < 4000
    with pytest.raises(ValueError, match="complete"):
        Grammar.from_bytes(content[:-1])


def test_token_files_store_documents_in_id_order(spark, without_broadcasts, folder):
    vocabulary, tokenizer = loaded("byte_bpe_50k.json")
    rng = random.Random(0)
    texts = [
        *(random_text(rng, rng.randint(1, 80)) for _ in range(90)),
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
    ]
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *((7 * index, text) for index, text in enumerate(texts)),
    ]
    docs = make_df(
        spark, rng.sample(rows, len(rows)), "doc_id long, text string"
    ).withColumn("shard", F.lit("x"))
    write_token_files(docs, folder, vocabulary, shard_bytes=2000)

    stream, expected = [], []
    for doc_id, text in rows:
        ids = expected_ids(tokenizer, text)
        expected.append(
            (doc_id, len(stream), len(ids), np.array(ids, ID_TYPE).tobytes())
        )
        stream += ids
    assert (
        sorted(read_token_files(spark, folder).collect(), key=lambda row: row.start)
        == expected
    )
    for start, stop in [(1234, 5678), (len(stream) - 1, len(stream) + 9), (50, 50)]:
        content = b"".join(
            row.ids
            for row in sorted(read_token_range(spark, folder, start, stop).collect())
        )
        assert np.frombuffer(content, ID_TYPE).tolist() == stream[start:stop]


def test_duplicate_rows_are_encoded_across_multiple_tasks(
    spark, without_broadcasts, folder
):
    vocabulary, tokenizer = loaded("byte_bpe_50k.json")
    write_token_files(
        spark.range(0, 600, 1, 6).selectExpr("7 AS doc_id", "'once more' AS text"),
        folder,
        vocabulary,
    )
    length = len(expected_ids(tokenizer, "once more"))
    assert spark.read.parquet(f"{folder}/index").count() == 3
    assert sorted(row.start for row in read_token_files(spark, folder).collect()) == [
        *range(0, 600 * length, length)
    ]


def test_empty_corpus_round_trip(spark, folder):
    write_token_files(documents(spark, []), folder, loaded("byte_bpe_50k.json")[0])
    assert read_token_files(spark, folder).collect() == []
