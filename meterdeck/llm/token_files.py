"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A token directory contains two Parquet tables. `shards` has one row per shard: its document ids and lengths, and its
grammar in the binary format of `meterdeck.llm.grammar`. `index` records each shard's offset in the stream. It is
written last, so its presence marks the directory as complete.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.llm import arrays, tasks
from meterdeck.llm.grammar import Grammar, compress
from meterdeck.llm.tokens import Vocabulary
from meterdeck.operators.running import RunningAggregate
from meterdeck.sources import files

_SORT_PREFIX_BYTES = 64
_SHARD_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, n_tokens long, grammar binary"
)
_INDEX_SCHEMA = "shard long, start long, stop long"
# Rows are about 1 MB each, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shard_bytes: int = 2 << 20
) -> None:
    """Encode documents in ascending `doc_id` order and write them to the new directory `path`.

    Each shard contains whole documents: about `shard_bytes` of text, or one larger document. Null text is treated
    as empty and yields only the end token. Every row is written: null ids sort first, and rows with the same id
    are ordered by text prefix, then by text hash. Other columns are ignored. Empty input produces a directory
    with no shards.
    """
    spark = docs.sparkSession
    text_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    # Short sort keys keep the range partitioner's sample small. The source partition id lets identical rows span partitions.
    sort_keys = [
        F.col("doc_id"),
        F.substring("text", 1, _SORT_PREFIX_BYTES),
        F.xxhash64("text"),
    ]
    partitioned_df = text_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    encode_fn = partial(
        _encode_shards,
        vocabulary=spark.sparkContext.broadcast(vocabulary),
        shard_bytes=shard_bytes,
    )
    shards = tasks.map_batches(sorted_df, encode_fn, _SHARD_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(files.join(path, "shards"))

    shard_sizes = _read_shards(spark, path).select("shard", "n_tokens")
    index = RunningAggregate([], [F.col("shard")], F.sum, {"stop": "n_tokens"}).over(
        shard_sizes
    )
    start = (F.col("stop") - F.col("n_tokens")).alias("start")
    index.select("shard", start, "stop").write.parquet(files.join(path, "index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    shards = tasks.broadcast_or_salted_join(
        _read_shards(spark, path), _read_index(spark, path), ["shard"]
    )
    return tasks.map_batches(
        shards, _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Decode only the token ids in [start, stop), returning one row of `start` and `ids` per overlapping shard."""
    index = _read_index(spark, path).where(
        F.greatest("start", F.lit(start)) < F.least("stop", F.lit(stop))
    )
    first_shard, last_shard = index.agg(F.min("shard"), F.max("shard")).first()
    shards = (
        _read_shards(spark, path)
        .where(F.col("shard").between(F.lit(first_shard), F.lit(last_shard)))
        .select("shard", "grammar")
    )

    def decode_range(shard):
        ids = Grammar.from_bytes(shard["grammar"]).decode(
            start - shard["start"], stop - shard["start"]
        )
        yield {"start": max(start, shard["start"]), "ids": ids.tobytes()}

    return tasks.map_rows(
        tasks.broadcast_or_salted_join(shards, index, ["shard"]),
        decode_range,
        "start long, ids binary",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(
        files.join(path, "shards")
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(path, "index"))


def _encode_shards(batches, vocabulary, shard_bytes: int):
    for docs in tasks.rebatch_by_text_size(batches, shard_bytes):
        ids, doc_offsets = vocabulary.value.encode(docs["text"])
        yield {
            "doc_ids": [docs["doc_id"].to_pylist()],
            "doc_lengths": [np.diff(doc_offsets)],
            "n_tokens": [len(ids)],
            "grammar": [compress(ids).to_bytes()],
        }


def _decode_documents(batches):
    for batch in batches:
        for shard in batch.to_pylist():
            doc_offsets = arrays.lengths_to_offsets(shard["doc_lengths"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": shard["doc_lengths"],
                "ids": arrays.pack(
                    Grammar.from_bytes(shard["grammar"]).decode(), doc_offsets
                ),
            }
