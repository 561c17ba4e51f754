"""A corpus checkpointed in chunks of whole documents, for operators that scan it multiple times.

A chunk is the unit of pre-aggregation: it emits each distinct key once, however many of its documents contain
it. Results are routed back by (chunk, position), so the text is never shuffled along with them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterdeck.llm import arrays, tasks
from meterdeck.operators.joins import join_salted

CHUNK_BYTES = 2 << 20
# Duplicate windows starting in [start, stop). A row without a fingerprint is a confirmed duplicate; a row with one
# is a duplicate only if another row has the same fingerprint.
WINDOW_SCHEMA = "chunk long, start long, stop long, high long, low long"
SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Chunk:
    number: int
    table: pa.Table
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def load(cls, chunk_id: pa.Scalar, payload: pa.Scalar) -> "Chunk":
        table = pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        return cls(chunk_id.as_py(), table, *arrays.unpack(table["text"]))

    def texts_without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts as binary, with the bytes marked in `drop_mask` removed. Nulls are preserved."""
        offsets = self.bounds - np.searchsorted(np.flatnonzero(drop_mask), self.bounds)
        return pc.if_else(
            self.table["text"].is_valid(),
            arrays.pack(self.data[~drop_mask], offsets),
            None,
        )


class WordSpans:
    """Byte ranges of words delimited by ASCII whitespace. `bounds` holds each text's offset into the words."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_word[boundaries[:-1]])
        self._data = data
        self.starts = boundaries[start_indices]
        self.stops = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, text_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_byte_ranges(
            self._data, self.starts, self.stops - self.starts
        )


class ChunkedCorpus:
    """Documents stored as compressed chunks of about `chunk_bytes` of text, with other columns in a `row` struct."""

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        rows = docs.select(
            F.col("text").cast("binary").alias("text"),
            F.struct("*").dropFields("text").alias("row"),
        )
        chunks = tasks.map_batches(
            rows,
            partial(_compress_chunks, chunk_bytes=chunk_bytes),
            "payload binary, n_bytes long",
        )
        checkpointed = tasks.checkpoint_and_clean_shuffle(
            chunks.withColumn("chunk", F.monotonically_increasing_id())
        )
        self._columns = docs.columns
        self._row_field = rows.schema["row"]
        self._chunks = checkpointed.select("chunk", "payload")
        self.chunk_bytes = chunk_bytes
        self.n_bytes = checkpointed.agg(F.sum("n_bytes")).first()[0] or 0

    def scan(self, work: Callable[[Chunk], dict], schema: str) -> DataFrame:
        def process_batches(batches):
            for batch in batches:
                yield from map(work, map(Chunk.load, batch["chunk"], batch["payload"]))

        return tasks.map_batches(self._chunks, process_batches, schema)

    def scan_with(
        self,
        annotations: DataFrame,
        work: Callable[[Chunk, pa.Table], dict],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `work` to each chunk and its `annotations`, whose size must be proportional to the chunk's."""
        return tasks.map_cogroups(
            self._chunks, annotations, ["chunk"], partial(_apply_to_chunk, work), schema
        )

    def serve(
        self, requests: DataFrame, work: Callable[[Chunk, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Apply `work` to chunks and their (chunk, sender, body) `requests`. Hot chunks are split by salting."""
        salted_dfs = tasks.salt_by_load(
            self._chunks,
            requests,
            "chunk",
            "sender",
            F.length("body"),
            8 * self.chunk_bytes,
        )
        return tasks.map_cogroups(
            *salted_dfs, ["chunk", "salt"], partial(_apply_to_chunk, work), schema
        )

    def rewrite(
        self,
        annotations: DataFrame,
        work: Callable[[Chunk, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Add or replace document columns with those returned by `work`, which must include `text`."""
        result_schema = StructType.fromDDL(schema)
        rows = self.scan_with(
            annotations,
            lambda chunk, chunk_annotations: {
                "row": chunk.table["row"],
                **work(chunk, chunk_annotations),
            },
            StructType([self._row_field, *result_schema]),
        )
        added_columns = [name for name in result_schema.names if name != "text"]
        retained_columns = [
            name for name in self._columns if name.lower() not in added_columns
        ]
        columns = [
            "text" if name.lower() == "text" else F.col("row")[name].alias(name)
            for name in retained_columns
        ]
        return rows.select(*columns, *added_columns)


def _compress_chunks(batches, chunk_bytes: int):
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in tasks.rebatch_by_text_size(batches, chunk_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())
        yield {
            "payload": [sink.getvalue().to_pybytes()],
            "n_bytes": [table["text"].nbytes],
        }


def _apply_to_chunk(work, stored: pa.Table, rows: pa.Table) -> dict:
    return work(Chunk.load(stored["chunk"][0], stored["payload"][0]), rows)


def build_window_table(
    chunk_id,
    start: np.ndarray,
    stop: np.ndarray,
    fingerprints: np.ndarray | None = None,
) -> pa.Table:
    """Build a `WINDOW_SCHEMA` table. `fingerprints`, if given, holds two 64-bit words per row."""
    null_columns = [pa.nulls(len(start), pa.int64())] * 2
    high, low = null_columns if fingerprints is None else fingerprints.view(np.int64).T
    chunk_ids = np.broadcast_to(np.asarray(chunk_id, np.int64), start.shape).copy()
    return pa.table(
        {"chunk": chunk_ids, "start": start, "stop": stop, "high": high, "low": low}
    )


def concat_to_columns(*tables: pa.Table) -> dict:
    combined = pa.concat_tables(tables)
    return dict(zip(combined.column_names, combined.columns))


def filter_duplicate_windows(rows: DataFrame) -> DataFrame:
    """Return (chunk, start, stop) for `WINDOW_SCHEMA` rows that are already confirmed or share a fingerprint."""
    rows = tasks.checkpoint_and_clean_shuffle(rows)
    candidates = rows.where(F.col("high").isNotNull())
    duplicate_fingerprints = (
        candidates.groupBy("high", "low")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    confirmed = join_salted(
        candidates, duplicate_fingerprints, ["high", "low"], "left_semi"
    )
    return (
        rows.where(F.col("high").isNull())
        .unionByName(confirmed)
        .select("chunk", "start", "stop")
    )
