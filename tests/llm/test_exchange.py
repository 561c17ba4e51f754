"""Test cross-chunk key counts and index probes, over direct and multi-hop routes, against an in-memory reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterdeck.llm import arrays, exchange, tasks
from meterdeck.llm.chunks import CHUNK_BYTES, ChunkedCorpus, WordSpans
from meterdeck.llm.exchange import ENTRY_DTYPE, Route, Tally
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

BYTES_PER_WORD = 6


@pytest.fixture(params=[(64, 1), (4, 3)], ids=["direct", "relayed"])
def corpus(request, spark, monkeypatch):
    """Build a corpus of about 130 chunks that all share one word (a hot key)."""
    min_receivers, expected_hops = request.param
    monkeypatch.setattr(exchange, "_LEAST_RECEIVERS", min_receivers)
    rng = random.Random(0)
    texts = [f"common {random_text(rng, 14)}" for _ in range(300)]
    chunked_corpus = ChunkedCorpus(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), chunk_bytes=300
    )
    assert (
        Route.plan(
            chunked_corpus.n_bytes, chunked_corpus.chunk_bytes, BYTES_PER_WORD
        ).hops
        == expected_hops
    )
    return chunked_corpus


def collect_word_positions(corpus):
    def get_positions(chunk):
        keys = WordSpans(chunk.data, chunk.bounds).hashes
        return {
            "chunk": [chunk.number] * len(keys),
            "slot": list(range(len(keys))),
            "key": keys.view("int64"),
        }

    return sorted(
        corpus.scan(get_positions, "chunk long, slot long, key long").collect()
    )


def test_each_chunk_receives_global_key_counts(corpus, monkeypatch):
    def hash_words(chunk):
        return WordSpans(chunk.data, chunk.bounds).hashes

    def read_totals(chunk, counts):
        return {
            "key": arrays.distinct(hash_words(chunk)).view("int64"),
            "total": exchange.key_totals(counts),
        }

    group_sizes, map_groups = [], tasks.map_groups

    def map_groups_spy(df, keys, *args):
        group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(tasks, "map_groups", map_groups_spy)
    totals_df = corpus.scan_with(
        exchange.count_keys(corpus, hash_words, BYTES_PER_WORD),
        read_totals,
        "key long, total long",
    )
    assert set(totals_df.collect()) == set(
        Counter(row.key for row in collect_word_positions(corpus)).items()
    )
    assert (
        max(group_sizes)
        <= 6 * Route.plan(corpus.n_bytes, corpus.chunk_bytes, BYTES_PER_WORD).fan_out
    )


def test_probe_returns_first_occurrence_of_duplicate_keys(corpus):
    def build_tally(chunk):
        keys = WordSpans(chunk.data, chunk.bounds).hashes
        return Tally.of(
            keys,
            arrays.records(
                ENTRY_DTYPE,
                len(keys),
                key=keys,
                chunk=chunk.number,
                slot=range(len(keys)),
            ),
        )

    first_positions, expected = {}, set()
    for chunk, slot, key in collect_word_positions(corpus):
        if first_positions.setdefault(key, (chunk, slot)) != (chunk, slot):
            expected.add((chunk, *first_positions[key]))
    replies = exchange.probe_index(corpus, build_tally, BYTES_PER_WORD).toArrow()
    entries, bounds = arrays.unpack(replies["entries"], ENTRY_DTYPE)
    receivers = replies["chunk"].to_numpy()[arrays.parent_indices(bounds)]
    assert sorted(zip(receivers, entries["chunk"], entries["slot"])) == sorted(expected)


@pytest.mark.parametrize(
    "n_bytes, hops", [(0, 1), (10**11, 1), (10**12, 2), (10**14, 2)]
)
def test_route_needs_at_most_two_hops_up_to_100_tb(n_bytes, hops):
    route = Route.plan(n_bytes, CHUNK_BYTES, BYTES_PER_WORD)
    assert route.hops == hops
    assert CHUNK_BYTES / BYTES_PER_WORD / route.fan_out >= 16
    assert n_bytes / route.fan_out**route.hops <= BYTES_PER_WORD * CHUNK_BYTES / 2
