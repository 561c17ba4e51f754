"""Pack tokenised documents into training sequences with little padding, splitting only oversized documents."""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import arrays, tasks
from meterdeck.llm.bin_completion import pack_by_bin_completion
from meterdeck.llm.tokens import Vocabulary

_BATCH_BYTES = 4 << 20
# Another packing round is only worthwhile if the group count drops to at most this fraction of the previous one.
_SHRINK_FACTOR = 0.75
_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, room long"


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenise documents and split those longer than `capacity` tokens into full pieces and a remainder.

    Returns `doc_id`, `piece` (zero-based), its `start` offset in the document, `length`, and `ids` as little-endian
    32-bit integers. Null text is treated as empty and yields only the end token. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    text_df = docs.select(
        F.col("doc_id").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    split_fn = partial(
        _split_batches,
        vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary),
        capacity=capacity,
    )
    return tasks.map_batches(
        text_df, split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 32_768
) -> DataFrame:
    """Bin-pack pieces into sequences of `capacity` tokens, assigning each a `sequence_id` and an `offset`.

    Packing shuffles only the lengths. They are hash-partitioned into groups of about `group_size`, and each group
    is packed by bin completion. Partially filled sequences are then pooled across groups and repacked for as long
    as the pool keeps shrinking.

    All columns are preserved, except that existing `sequence_id` and `offset` columns are replaced. Raises
    ValueError if any `length` is null, below 1 or above `capacity`.
    """
    items_df = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    items_df = tasks.checkpoint_and_clean_shuffle(
        items_df.withColumn("item", F.monotonically_increasing_id())
    )
    # A sequence uses the id of one of its items. Each item starts in its own sequence.
    initial_placements = items_df.select(
        "item",
        F.col("row.length").cast("long").alias("length"),
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        (capacity - F.col("row.length")).cast("long").alias("room"),
    )
    is_valid_length = F.col("length").between(1, capacity)
    if initial_placements.where(~is_valid_length | is_valid_length.isNull()).count():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    placements = initial_placements
    n_groups = math.inf
    while (
        next_n_groups := 1 + placements.where(F.col("room") > 0).count() // group_size
    ) <= _SHRINK_FACTOR * n_groups:
        placements = tasks.checkpoint_and_clean_shuffle(
            _repack(placements, capacity, next_n_groups)
        )
        n_groups = next_n_groups
    return items_df.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, plus the `doc_ids` and `lengths` needed for an attention mask."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _split_batches(batches, vocabulary, capacity: int):
    for docs in tasks.rebatch_by_text_size(batches, _BATCH_BYTES):
        ids, doc_offsets = vocabulary.value.encode(docs["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(doc_offsets[doc_idx] + piece_idx * capacity, len(ids))
        yield {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": arrays.pack(ids, piece_offsets),
        }


def _repack(placements: DataFrame, capacity: int, n_groups: int) -> DataFrame:
    """Repack partially filled sequences in groups hashed by `sequence_id`, leaving full sequences unchanged."""
    underfilled_df = placements.where(F.col("room") > 0).withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    )
    repacked_df = tasks.map_groups(
        underfilled_df,
        ["group"],
        partial(_pack_group, capacity=capacity),
        _PLACEMENT_SCHEMA,
    )
    return placements.where(F.col("room") == 0).unionByName(repacked_df)


def _pack_group(group: pa.Table, capacity: int) -> dict:
    current_placements = group.drop_columns("group").sort_by("item").to_pydict()
    bins = pack_by_bin_completion(current_placements["length"], capacity)
    if len(bins) >= len(set(current_placements["sequence_id"])):
        return current_placements
    items_by_length = defaultdict(list)
    for item, length in zip(current_placements["item"], current_placements["length"]):
        items_by_length[length].append(item)
    items = np.array(
        [items_by_length[length].pop() for sizes in bins for length in sizes]
    )
    lengths = np.concatenate(bins)
    bin_offsets = arrays.lengths_to_offsets([len(sizes) for sizes in bins])
    bin_idx = arrays.parent_indices(bin_offsets)
    token_offsets = arrays.lengths_to_offsets(lengths)
    return {
        "item": items,
        "length": lengths,
        "sequence_id": items[bin_offsets[bin_idx]],
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]],
        "room": capacity - np.diff(token_offsets[bin_offsets])[bin_idx],
    }
