"""Substring deduplication with fixed-block anchors: remove passages that occur more than once in the corpus.

Documents are split into blocks of half a window, so that every window contains a complete block.

1. Index each block by its first occurrence, and probe the index with every rolling block-sized window.
2. Chain hits on consecutive blocks, and extend each chain word by word in both directions against the indexed
   text. If a match is at least one window long, mark both occurrences.
3. Two hits on the same block may continue to match each other after both diverge from the indexed text. To catch
   these, compare the few windows not fully covered by a match with each other by fingerprint.

Each hit is compared with one indexed block, so the cost of a passage is linear in its occurrences, not quadratic.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import arrays, chunks, exchange, tasks
from meterdeck.llm.chunks import CHUNK_BYTES, Chunk, ChunkedCorpus, WordSpans

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = (
    f"text binary, n_words long, n_removed long, removed_spans {chunks.SPANS_TYPE}"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. All occurrences are
    removed, even within one document. Only those words and their trailing whitespace are removed from `text`.
    Adds `n_words`, `n_removed` and `removed_spans` (the maximal removed spans, as word offsets into the input).

    Returns one row per input row. Null text has no words and stays null, texts shorter than the window are
    unchanged, and duplicate rows count as repeated text. Other columns, null or not, are preserved unless
    their name collides with an added column. Each task holds `chunk_bytes` of text, or one larger document.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    corpus = ChunkedCorpus(docs, chunk_bytes)
    anchors = exchange.probe_index(
        corpus, partial(_hash_probes_and_blocks, window=window), _BYTES_PER_WORD
    )

    chains = corpus.scan_with(
        anchors,
        partial(_chain_hits, window=window),
        "chunk long, sender long, body binary",
    )
    matches = corpus.serve(
        tasks.checkpoint_and_clean_shuffle(chains),
        partial(_extend_chains, window=window),
        "chunk long, start long, stop long",
    )

    findings = tasks.checkpoint_and_clean_shuffle(matches).unionByName(
        anchors, allowMissingColumns=True
    )
    windows = corpus.scan_with(
        findings, partial(_fingerprint_hit_windows, window=window), chunks.WINDOW_SCHEMA
    )
    result = corpus.rewrite(
        chunks.filter_duplicate_windows(windows),
        partial(_remove_repeated_spans, window=window),
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", F.col("text").cast("string"))


class _WordLayout:
    """A chunk's words as a flat array of slots, with a sentinel slot (hash 0) before and after each document."""

    def __init__(self, chunk: Chunk, window: int):
        self.number = chunk.number
        self.words = WordSpans(chunk.data, chunk.bounds)
        self.block = (window + 1) // 2
        self.reach = window - self.block
        self.lengths = np.diff(self.words.bounds)
        self.firsts = self.words.bounds[:-1] + np.arange(1, len(self.lengths) + 1)
        self.size = self.words.bounds[-1] + len(self.lengths) + 1
        context_dtype = (np.uint64, (self.reach,))
        position_fields = [
            (name, np.int32) for name in ("slot", "indexed_slot", "length")
        ]
        self.chain_layout = np.dtype(
            [*position_fields, ("before", *context_dtype), ("after", *context_dtype)]
        )

    def starts(self, width: int) -> np.ndarray:
        """Return the start slot of every window of `width` words that fits within one document."""
        return arrays.concat_ranges(self.firsts, (self.lengths - width + 1).clip(0))

    def hashes(self) -> np.ndarray:
        return np.insert(self.words.hashes, self.words.bounds, 0)

    def flanks(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the hashes of the `reach` context words before and after each span, nearest first."""
        steps = np.arange(self.reach)
        context_slots = (
            starts[:, None] - 1 - steps,
            (starts + lengths)[:, None] + steps,
        )
        return [hashes.take(slots, mode="clip") for slots in context_slots]

    def hits(
        self, hashes: np.ndarray, anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots that match an indexed block, and the matched blocks, excluding self-matches."""
        blocks, _ = arrays.unpack(anchors["entries"], exchange.ENTRY_DTYPE)
        keys, first_idx = np.unique(blocks["key"], return_index=True)
        starts = self.starts(self.block)
        probe_idx, key_idx = arrays.find_matching_indices(
            arrays.window_hashes(hashes, self.block)[starts], keys
        )
        slots = starts[probe_idx]
        blocks = blocks[first_idx[key_idx]]
        is_other_occurrence = (blocks["chunk"] != self.number) | (
            blocks["slot"] != slots
        )
        return slots[is_other_occurrence], blocks[is_other_occurrence]


def _hash_probes_and_blocks(chunk: Chunk, window: int) -> exchange.Tally:
    """Hash every rolling block-sized window and build an index entry for each non-overlapping block."""
    layout = _WordLayout(chunk, window)
    rolling_hashes = arrays.window_hashes(layout.hashes(), layout.block)
    block_counts = layout.lengths // layout.block
    slots = np.repeat(
        layout.firsts, block_counts
    ) + layout.block * arrays.concat_ranges(np.zeros_like(block_counts), block_counts)
    blocks = arrays.records(
        exchange.ENTRY_DTYPE,
        len(slots),
        key=rolling_hashes[slots],
        chunk=chunk.number,
        slot=slots,
    )
    return exchange.Tally.of(rolling_hashes[layout.starts(layout.block)], blocks)


def _chain_hits(chunk: Chunk, anchors: pa.Table, window: int) -> dict:
    """Chain hits on consecutive blocks and route each chain, with its context, to the chunk containing those blocks."""
    layout = _WordLayout(chunk, window)
    hashes = layout.hashes()
    slots, blocks = layout.hits(hashes, anchors)
    # Hits with the same context extend identically, so shuffle only one; `_fingerprint_hit_windows` handles the rest.
    context_hashes = arrays.window_hashes(
        np.pad(hashes, layout.reach), layout.block + 2 * layout.reach
    )
    unique_idx = np.unique(context_hashes[slots], return_index=True)[1]
    slots, target_chunks, shifts = (
        slots[unique_idx],
        blocks["chunk"][unique_idx],
        blocks["slot"][unique_idx] - slots[unique_idx],
    )

    order = np.lexsort((slots, shifts, target_chunks))
    slots = slots[order]
    target_chunks = target_chunks[order]
    shifts = shifts[order]
    run_offsets = arrays.run_offsets(
        target_chunks, shifts, slots - layout.block * np.arange(len(slots))
    )
    slots = slots[run_offsets[:-1]]
    target_chunks = target_chunks[run_offsets[:-1]]
    shifts = shifts[run_offsets[:-1]]
    lengths = layout.block * np.diff(run_offsets)
    left_context, right_context = layout.flanks(hashes, slots, lengths)
    fields = {
        "slot": slots,
        "indexed_slot": slots + shifts,
        "length": lengths,
        "before": left_context,
        "after": right_context,
    }
    request_offsets = arrays.run_offsets(target_chunks)
    return {
        "chunk": target_chunks[request_offsets[:-1]],
        "sender": np.full(len(request_offsets) - 1, chunk.number),
        "body": arrays.pack(
            arrays.records(layout.chain_layout, len(slots), **fields), request_offsets
        ),
    }


def _extend_chains(chunk: Chunk, requests: pa.Table, window: int) -> dict:
    """Extend chains against the indexed text and return ranges of matching window starts for both occurrences."""
    layout = _WordLayout(chunk, window)
    chains, request_offsets = arrays.unpack(requests["body"], layout.chain_layout)
    senders = np.repeat(requests["sender"].to_numpy(), np.diff(request_offsets))
    indexed_contexts = layout.flanks(
        layout.hashes(), chains["indexed_slot"], chains["length"]
    )
    left_extension, right_extension = (
        np.logical_and.accumulate(
            (context == chains[side]) & (context != 0), axis=1
        ).sum(axis=1)
        for context, side in zip(indexed_contexts, ("before", "after"))
    )
    n_windows = left_extension + chains["length"] + right_extension - window + 1
    indexed_starts = chains["indexed_slot"] - left_extension
    sender_starts = chains["slot"] - left_extension
    starts, stops = arrays.merge_spans(indexed_starts, indexed_starts + n_windows)
    has_full_window = n_windows > 0
    return {
        "chunk": np.concatenate(
            [np.full(len(starts), chunk.number), senders[has_full_window]]
        ),
        "start": np.concatenate([starts, sender_starts[has_full_window]]),
        "stop": np.concatenate([stops, (sender_starts + n_windows)[has_full_window]]),
    }


def _fingerprint_hit_windows(chunk: Chunk, findings: pa.Table, window: int) -> dict:
    """Return confirmed repeats, plus a fingerprint for each distinct window with a hit but no extended match."""
    layout = _WordLayout(chunk, window)
    hashes = layout.hashes()
    slots, _ = layout.hits(hashes, findings)
    starts, stops = (
        findings[name].drop_null().to_numpy() for name in ("start", "stop")
    )
    window_starts = layout.starts(window)
    window_starts = window_starts[
        arrays.spans_to_mask((slots - layout.reach).clip(0), slots + 1, layout.size)[
            window_starts
        ]
    ]

    fingerprint_halves = [
        arrays.window_hashes(word_hashes, window)[window_starts]
        for word_hashes in (hashes, arrays.scramble(hashes))
    ]
    order = np.lexsort(fingerprint_halves)
    window_starts, fingerprints = (
        window_starts[order],
        np.column_stack(fingerprint_halves)[order],
    )
    run_offsets = arrays.run_offsets(*fingerprints.T)
    duplicate_starts = window_starts[
        np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))
    ]
    confirmed_spans = arrays.merge_spans(
        np.concatenate([starts, duplicate_starts]),
        np.concatenate([stops, duplicate_starts + 1]),
    )

    # A window that matches the indexed text does so at every occurrence, so it needs no fingerprint.
    n_extended = np.diff(
        arrays.lengths_to_offsets(
            arrays.spans_to_mask(starts, stops, layout.size)[window_starts]
        )[run_offsets]
    )
    candidate_idx = run_offsets[:-1][n_extended == 0]
    candidate_windows = chunks.build_window_table(
        chunk.number,
        window_starts[candidate_idx],
        window_starts[candidate_idx] + 1,
        fingerprints[candidate_idx],
    )
    return chunks.concat_to_columns(
        chunks.build_window_table(chunk.number, *confirmed_spans), candidate_windows
    )


def _remove_repeated_spans(chunk: Chunk, repeated: pa.Table, window: int) -> dict:
    layout = _WordLayout(chunk, window)
    words = layout.words
    slot_mask = arrays.spans_to_mask(
        repeated["start"].to_numpy(),
        repeated["stop"].to_numpy() + window - 1,
        layout.size,
    )
    is_removed = slot_mask[layout.starts(1)]
    removed_idx = np.flatnonzero(is_removed)
    next_word_starts = np.append(words.starts, len(chunk.data))[removed_idx + 1]
    text_ends = chunk.bounds[np.searchsorted(words.bounds, removed_idx, "right")]
    byte_mask = arrays.spans_to_mask(
        words.starts[removed_idx],
        np.minimum(next_word_starts, text_ends),
        len(chunk.data),
    )
    return {
        "text": chunk.texts_without(byte_mask),
        "n_words": layout.lengths,
        "n_removed": np.diff(np.searchsorted(removed_idx, words.bounds)),
        "removed_spans": arrays.mask_to_span_lists(is_removed, words.bounds),
    }
