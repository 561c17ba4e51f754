"""Build the suffix array for a shard of texts using prefix-free parsing (Boucher et al., 2019).

A short byte window whose rolling hash falls below a threshold is a trigger string: it ends one phrase and starts
the next. No phrase suffix longer than a trigger is a proper prefix of another, so text suffixes can be ordered
by their phrase suffixes, with ties broken by the phrases that follow.
Only the distinct phrases and the short sequence of phrase ids are sorted, which is cheap for repetitive text.
"""

import numpy as np
import pyarrow.compute as pc

from meterdeck.llm import arrays

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of smaller suffixes for each position, by prefix doubling. Suffixes end at sequence boundaries."""
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max((63 - size.bit_length()) // bits_per_symbol, 1)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys = keys << bits_per_symbol | padded[step : step + size] * (
            suffix_lengths > step
        )

    ranks = np.zeros(size, np.int64)
    tied_idx = np.arange(size)
    while len(tied_idx):
        keys, order = arrays.sort_with_indices(keys)
        tied_idx = tied_idx[order]
        run_offsets = arrays.run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        ranks[tied_idx] += np.repeat(
            run_offsets[:-1], run_lengths
        ) - arrays.run_start_indices(ranks[tied_idx])
        tied_idx = tied_idx[
            np.repeat(run_lengths > 1, run_lengths)
            & (suffix_lengths[tied_idx] >= prefix_length)
        ]
        next_ranks = np.where(
            suffix_lengths[tied_idx] > prefix_length,
            ranks.take(tied_idx + prefix_length, mode="clip") + 1,
            0,
        )
        keys = ranks[tied_idx] * (size + 1) + next_ranks
        prefix_length *= 2
    return ranks


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, trigger_length: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase starts and stops, about `spacing` bytes apart. Adjacent phrases overlap by `trigger_length` bytes."""
    hashes = arrays.sliding_reduce(
        lambda left, right: (left ^ left >> 15) * _HASH_MULTIPLIER + right,
        data * _HASH_MULTIPLIER,
        trigger_length,
    )
    trigger_starts = np.flatnonzero(hashes <= 0xFFFFFFFF // spacing)
    trigger_starts = trigger_starts[
        trigger_starts + trigger_length
        <= offsets[np.searchsorted(offsets, trigger_starts, "right")]
    ]
    boundaries = arrays.distinct(np.concatenate([trigger_starts, offsets]))
    starts = boundaries[:-1]
    return starts, np.minimum(
        boundaries[1:] + trigger_length,
        offsets[np.searchsorted(offsets, starts, "right")],
    )


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    trigger_length: int = 4,
    spacing: int = 24,
) -> np.ndarray:
    """Return the indices that sort `positions` by suffix, up to the end of each text. `positions` must be ascending."""
    starts, stops = parse_phrases(data, offsets, trigger_length, spacing)
    lengths = stops - starts
    encoded = arrays.pack(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    ).dictionary_encode()
    parse = encoded.indices.to_numpy()
    parse_offsets = np.searchsorted(starts, offsets)
    parse_ranks = np.append(
        suffix_ranks(pc.rank(encoded.dictionary).to_numpy()[parse], parse_offsets) + 1,
        0,
    )
    # Zero the rank at each text boundary, because the last phrase of a text has no successor.
    parse_ranks[parse_offsets] = 0

    # Only dictionary phrases that contain a requested position need their suffixes ranked.
    position_counts = np.diff(np.searchsorted(positions, np.append(starts, len(data))))
    phrase_idx = np.flatnonzero(position_counts)
    entries, entry_idx = np.unique(parse[phrase_idx], return_inverse=True)
    dictionary, entry_offsets = arrays.unpack(encoded.dictionary.take(entries))
    dictionary_positions = positions + np.repeat(
        entry_offsets[entry_idx] - starts[phrase_idx], position_counts[phrase_idx]
    )
    phrase_suffix_ranks = suffix_ranks(dictionary, entry_offsets)[dictionary_positions]
    next_ranks = np.repeat(parse_ranks[phrase_idx + 1], position_counts[phrase_idx])
    return arrays.sort_with_indices(
        phrase_suffix_ranks * len(parse_ranks) + next_ranks
    )[1]
