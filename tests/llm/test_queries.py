"""Test the built-in text queries on the test datasets against DuckDB SQL or Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterdeck.llm import queries
from meterdeck.llm.tokens import ID_TYPE, Vocabulary
from tests.llm import test_neighbours, test_repeats


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def token_ids(data_dir, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(data_dir, "documents")
    )
    return {
        doc_id: np.array([*tokenizer.encode(text).ids, vocabulary.end_id], ID_TYPE)
        for doc_id, text in docs
    }


@pytest.mark.parametrize(
    "query", [query for query in queries.ALL if queries.duckdb_sql(query)]
)
def test_query_matches_duckdb(spark, small_dir, query):
    conn = duckdb.connect()
    for table_name in ("documents", "pages"):
        conn.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(table_name)
    expected = conn.sql(queries.duckdb_sql(query))
    actual_df = query(spark, small_dir)
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_repaired_chats_end_with_assistant_turn(spark, small_dir):
    actual = queries.repaired_chats(spark, small_dir).collect()
    turn_counts = Counter(
        turn["conv_id"] for turn in read_parquet_rows(small_dir, "conversations")
    )
    assert {row.conv_id: row.n_turns for row in actual} == turn_counts
    assert {row.roles[-1] for row in actual} == {"assistant"}


def test_repeated_byte_removal_digests_match_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_rows(small_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(bytes(deduped)).hexdigest(),
        )
        for (doc_id, text), (deduped, spans) in zip(
            texts.items(), test_repeats.brute_force(list(texts.values()), 200)
        )
    ]
    assert sorted(queries.repeated_byte_removal(spark, small_dir).collect()) == sorted(
        expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(medium_dir, "documents")
    }
    held_out = [
        row
        for row in queries.predicted_languages(spark, medium_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        key for key in languages if zlib.crc32(str(key).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98


def test_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [item["text"].upper() for item in read_parquet_rows(small_dir, "benchmark")]
    docs = read_parquet_rows(small_dir, "documents")
    expected = {
        doc["doc_id"]: any(item in doc["text"].upper() for item in items)
        for doc in docs
    }
    actual_df = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == expected and any(expected.values())


def test_token_file_round_trip_preserves_checksums(spark, small_dir):
    expected, start = [], 0
    for doc_id, ids in token_ids(
        small_dir, Vocabulary.load("byte_bpe_50k.json", 2)
    ).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_round_trip(spark, small_dir).collect()) == expected


def test_nearest_embeddings_reach_target_recall(spark, small_dir):
    rows = sorted(
        read_parquet_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    top_k = test_neighbours.brute_force(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 20), 20
    )
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in top_k}
    actual = set(
        map(tuple, queries.nearest_embeddings(spark, small_dir).drop("rank").collect())
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_packing_uses_minimum_number_of_sequences(spark, small_dir):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in token_ids(small_dir, queries.packing_vocabulary()).items()
        for start in range(0, len(ids), 4096)
    ]
    actual = sorted(queries.packed_sequences(spark, small_dir).collect())
    assert [row[:5] for row in actual] == expected
    assert len({row.sequence_id for row in actual}) == -(
        -sum(row.length for row in actual) // 4096
    )


@pytest.mark.parametrize(
    "query",
    [queries.repeated_word_removal, queries.packed_sequences, queries.url_verdicts],
)
def test_result_is_recomputed_after_shuffle_output_loss(
    spark, small_dir, without_broadcasts, query
):
    result_df = query(spark, small_dir)
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected
