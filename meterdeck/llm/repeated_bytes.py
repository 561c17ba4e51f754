"""Suffix-array deduplication: remove every byte of any long substring that occurs more than once in the corpus.

The suffix array is built in shards. A window's anchor (minimizer) is the smallest hash of its n-grams, so identical
windows share an anchor, and adjacent windows usually do. Each span of windows with the same anchor is shuffled
as one excerpt to that anchor's shard, unless the anchor occurs only once in the corpus. Shards therefore contain
highly repetitive text, which prefix-free parsing sorts cheaply, and identical windows are adjacent after sorting.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import arrays, chunks, exchange, tasks
from meterdeck.llm.chunks import CHUNK_BYTES, Chunk, ChunkedCorpus
from meterdeck.llm.suffix_order import sort_suffixes

_BYTE_HASHES = arrays.scramble(arrays.scramble(np.arange(1, 257, dtype=np.uint64)))
_BATCH_SIZE = 1 << 15
_EXCERPT_SCHEMA = "chunk long, start long, stop long, anchor long, total long, is_twin boolean, excerpt binary"
_RESULT_SCHEMA = (
    f"text binary, n_bytes long, n_removed long, removed_spans {chunks.SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document; substrings never span documents.
    `text` is replaced by the remaining UTF-8 bytes, as binary because a removal may split a character. Adds
    `n_bytes`, `n_removed` and `removed_spans` (the maximal removed spans, as byte offsets into the input).

    Returns one row per input row. Null text is treated as empty and stays null, texts shorter than the window
    are unchanged, and duplicate rows count as repeated text. Other columns, null or not, are preserved unless
    their name collides with an added column. Each task holds `chunk_bytes` of text, or one larger document.
    """
    if window < 3:
        raise ValueError("window must be at least 3 bytes")
    corpus = ChunkedCorpus(docs, chunk_bytes)
    anchor_counts = exchange.count_keys(
        corpus, lambda chunk: _find_anchored_spans(chunk, window)[3], window // 3
    )
    candidates = tasks.checkpoint_and_clean_shuffle(
        corpus.scan_with(
            anchor_counts,
            partial(_extract_candidate_excerpts, window=window),
            _EXCERPT_SCHEMA,
        )
    )

    excerpts = candidates.where(F.col("excerpt").isNotNull())
    shard_bytes = chunk_bytes // 2
    n_shards = (
        1 + (excerpts.agg(F.sum(F.length("excerpt"))).first()[0] or 0) // shard_bytes
    )
    # Salt hot anchors across several shards. Duplicates across those shards are then matched by fingerprint.
    n_salts = F.ceil(F.col("total") * (2 * window) / shard_bytes)
    shard = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("chunk", "start"), n_salts)),
        F.lit(n_shards),
    )
    sharded_excerpts = excerpts.select(
        shard.alias("shard"),
        "chunk",
        "start",
        "excerpt",
        (n_salts > 1).alias("is_split"),
    )
    windows = tasks.map_groups(
        sharded_excerpts,
        ["shard"],
        partial(_find_repeated_windows, window=window),
        chunks.WINDOW_SCHEMA,
    )

    repeated = chunks.filter_duplicate_windows(windows).unionByName(
        candidates.where("is_twin").select("chunk", "start", "stop")
    )
    return corpus.rewrite(
        repeated, partial(_remove_repeated_spans, window=window), _RESULT_SCHEMA
    )


def _find_anchored_spans(chunk: Chunk, window: int) -> list[np.ndarray]:
    """Return the starts, stops and anchors of same-anchor window spans, plus one hash per anchor occurrence."""
    ngram_size = window // 3
    ngrams_per_window = window - ngram_size + 1
    is_window_start = arrays.spans_to_mask(
        chunk.bounds[:-1], chunk.bounds[1:] - window + 1, len(chunk.data)
    )
    batch_results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.uint64)]
    ]
    for batch_start in range(0, len(chunk.data) - window + 1, _BATCH_SIZE):
        hashes = arrays.window_hashes(
            _BYTE_HASHES[
                chunk.data[batch_start : batch_start + _BATCH_SIZE + window - 1]
            ],
            ngram_size,
        )
        anchors = arrays.sliding_reduce(np.minimum, hashes, ngrams_per_window)
        is_valid_window = is_window_start[batch_start : batch_start + len(anchors)]
        anchors *= is_valid_window
        is_anchor = hashes == arrays.sliding_reduce(
            np.maximum, np.pad(anchors, ngrams_per_window - 1), ngrams_per_window
        )
        run_offsets = arrays.run_offsets(anchors, is_valid_window)
        is_valid_run = is_valid_window[run_offsets[:-1]]
        starts = run_offsets[:-1][is_valid_run]
        stops = run_offsets[1:][is_valid_run]
        batch_results.append(
            [
                batch_start + starts,
                batch_start + stops,
                *map(arrays.scramble, (anchors[starts], hashes[is_anchor])),
            ]
        )
    return [np.concatenate(column) for column in zip(*batch_results)]


def _extract_candidate_excerpts(chunk: Chunk, counted: pa.Table, window: int) -> dict:
    """Return spans whose anchor occurs more than once. Among spans with identical text, only the first has an excerpt."""
    starts, stops, anchors, occurrences = _find_anchored_spans(chunk, window)
    anchor_counts = exchange.key_totals(counted)[
        np.searchsorted(arrays.distinct(occurrences), anchors)
    ]
    starts, stops, anchors, anchor_counts = (
        column[anchor_counts > 1] for column in (starts, stops, anchors, anchor_counts)
    )
    lengths = stops - starts + window - 1
    excerpts = arrays.pack(
        chunk.data[arrays.concat_ranges(starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    excerpt_codes = excerpts.dictionary_encode().indices.to_numpy()
    _, first_idx, excerpt_counts = np.unique(
        excerpt_codes, return_index=True, return_counts=True
    )
    row_idx = np.arange(len(excerpt_codes))
    return {
        "chunk": np.full(len(starts), chunk.number),
        "start": starts,
        "stop": stops,
        "anchor": anchors.view(np.int64),
        "total": anchor_counts,
        "is_twin": excerpt_counts[excerpt_codes] > 1,
        "excerpt": excerpts.take(
            pa.array(row_idx, mask=first_idx[excerpt_codes] != row_idx)
        ),
    }


def _find_repeated_windows(shard: pa.Table, window: int) -> dict:
    """Sort the shard's suffixes and report those that share their first `window` bytes with an adjacent suffix."""
    data, offsets = arrays.unpack(shard["excerpt"])
    window_counts = np.diff(offsets) - window + 1
    positions = arrays.concat_ranges(offsets[:-1], window_counts)
    order = sort_suffixes(data, offsets, positions)

    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    equals_previous = np.zeros(len(order) + 1, bool)
    for batch_start in range(0, len(order), _BATCH_SIZE):
        batch = windows[positions[order[batch_start : batch_start + _BATCH_SIZE + 1]]]
        batch = arrays.pack(batch, np.arange(len(batch) + 1))
        equals_previous[batch_start + 1 : batch_start + len(batch)] = pc.equal(
            batch[1:], batch[:-1]
        ).to_numpy(zero_copy_only=False)
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = equals_previous[:-1] | equals_previous[1:]

    excerpt_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    chunk_ids = shard["chunk"].to_numpy()[excerpt_idx]
    chunk_positions = arrays.concat_ranges(shard["start"].to_numpy(), window_counts)
    run_offsets = arrays.run_offsets(is_repeated, excerpt_idx)
    is_repeated_run = is_repeated[run_offsets[:-1]]
    first_idx = run_offsets[:-1][is_repeated_run]
    last_idx = run_offsets[1:][is_repeated_run] - 1
    confirmed_windows = chunks.build_window_table(
        chunk_ids[first_idx], chunk_positions[first_idx], chunk_positions[last_idx] + 1
    )

    candidate_idx = order[
        ~equals_previous[:-1] & shard["is_split"].to_numpy()[excerpt_idx[order]]
    ]
    digests = b"".join(
        xxhash.xxh3_128_digest(data[start : start + window])
        for start in positions[candidate_idx]
    )
    fingerprints = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return chunks.concat_to_columns(
        confirmed_windows,
        chunks.build_window_table(
            chunk_ids[candidate_idx],
            chunk_positions[candidate_idx],
            chunk_positions[candidate_idx] + 1,
            fingerprints,
        ),
    )


def _remove_repeated_spans(chunk: Chunk, repeated: pa.Table, window: int) -> dict:
    is_removed = arrays.spans_to_mask(
        repeated["start"].to_numpy(),
        repeated["stop"].to_numpy() + window - 1,
        len(chunk.data),
    )
    return {
        "text": chunk.texts_without(is_removed),
        "n_bytes": np.diff(chunk.bounds),
        "n_removed": np.diff(np.searchsorted(np.flatnonzero(is_removed), chunk.bounds)),
        "removed_spans": arrays.mask_to_span_lists(is_removed, chunk.bounds),
    }
