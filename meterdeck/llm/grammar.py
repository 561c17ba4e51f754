"""Re-Pair compression (Larsson and Moffat, 2000) and binary serialization for a shard of token ids.

The format is little-endian. The header holds the magic bytes `RPR1` and four 32-bit fields: the first nonterminal,
the rule count, the sequence length and the bit width of an expansion length. The rule pairs, their expansion
lengths and the sequence follow, each bit-packed and padded to a byte boundary. The symbol bit width is the bit
length of the alphabet size.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterdeck.llm import arrays
from meterdeck.llm.tokens import ID_TYPE

_HEADER, _MAGIC = struct.Struct("<4s4I"), b"RPR1"
# Each pass replaces the pairs whose count is at least this fraction of the highest pair count.
_MIN_PASS_FRACTION = 1 / 256


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `first_rule` are token ids; `first_rule + i` expands to the pair `rules[i]`."""

    first_rule: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _offsets(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self._lengths(self.sequence))

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        return _symbol_lengths(symbols, self.first_rule, self.expansion_lengths)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in [start, stop), using the expansion lengths to skip rules outside the range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), ID_TYPE)
        if len(ids) == 0:
            return ids
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        while len(symbols):
            is_rule = symbols >= self.first_rule
            terminal_indices = np.flatnonzero(~is_rule)
            nonterminal_indices = np.flatnonzero(is_rule)
            ids[positions[terminal_indices]] = symbols[terminal_indices]
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.first_rule, axis=0
            ).T
            positions = positions[nonterminal_indices]
            right_positions = positions + self._lengths(left)
            needs_left = right_positions > 0
            needs_right = right_positions < len(ids)
            symbols = np.concatenate([left[needs_left], right[needs_right]])
            positions = np.concatenate(
                [positions[needs_left], right_positions[needs_right]]
            )
        return ids

    def to_bytes(self) -> bytes:
        symbol_bits = (self.first_rule + len(self.rules)).bit_length()
        length_bits = int(self.expansion_lengths.max(initial=1)).bit_length()
        header = _HEADER.pack(
            _MAGIC, self.first_rule, len(self.rules), len(self.sequence), length_bits
        )
        sections = (self.rules.ravel(), self.expansion_lengths, self.sequence)
        return header + b"".join(
            map(_pack_bits, sections, (symbol_bits, length_bits, symbol_bits))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Grammar":
        magic, first_rule, n_rules, n_symbols, length_bits = _HEADER.unpack_from(
            content
        )
        symbol_bits = (first_rule + n_rules).bit_length()
        counts = (2 * n_rules, n_rules, n_symbols)
        widths = (symbol_bits, length_bits, symbol_bits)
        offsets = _HEADER.size + arrays.lengths_to_offsets(
            [(count * bits + 7) // 8 for count, bits in zip(counts, widths)]
        )
        if magic != _MAGIC or offsets[-1] != len(content):
            raise ValueError("Not a complete grammar-compressed shard")
        sections = np.split(np.frombuffer(content, np.uint8), offsets[:-1])[1:]
        rules, lengths, sequence = map(_unpack_bits, sections, counts, widths)
        return cls(first_rule, rules.reshape(-1, 2), lengths, sequence)


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace adjacent pairs with new symbols, most frequent first, until no pair occurs `min_count` times.

    Storing a rule costs about three symbols, so by default a rule must save at least four.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    symbols = ids.astype(np.int64)
    first_rule = int(symbols.max(initial=0)) + 1
    rules = np.empty((0, 2), np.int64)
    lengths = np.empty(0, np.int64)
    # Replacements never increase an existing pair's count, so later passes skip infrequent pairs.
    is_active = np.ones(len(symbols), bool)
    while True:
        n_symbols = first_rule + len(rules)
        positions = _find_pair_positions(symbols, is_active)
        pairs, order = arrays.sort_with_indices(
            (symbols[:-1] * n_symbols + symbols[1:])[positions]
        )
        run_offsets = arrays.run_offsets(pairs)
        counts = np.diff(run_offsets)
        if counts.max(initial=0) < min_count:
            return Grammar(first_rule, rules, lengths, symbols)

        # Break ties by hash to keep dependency chains between overlapping pairs short.
        frequent = np.flatnonzero(
            counts >= max(min_count, counts.max() * _MIN_PASS_FRACTION)
        )
        frequent = frequent[
            np.argsort(counts[frequent] << 16 | frequent * 0x9E37 & 0xFFFF)
        ]
        ranks = np.where(counts < min_count, np.int32(-1), np.int32(0))
        ranks[frequent] = np.arange(1, len(frequent) + 1)
        priorities = np.zeros(len(symbols), np.int32)
        priorities[positions[order]] = np.repeat(ranks, counts)
        is_active &= priorities >= 0
        selected = _select_non_overlapping(priorities)
        pair_ids = priorities[selected].astype(np.intp) - 1
        meets_min_count = np.bincount(pair_ids, minlength=len(frequent)) >= min_count
        eligible_indices = np.flatnonzero(meets_min_count[pair_ids])
        selected = selected[eligible_indices]
        pair_ids = pair_ids[eligible_indices]

        new_rules = np.column_stack(
            np.divmod(pairs[run_offsets[frequent[meets_min_count]]], n_symbols)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, _symbol_lengths(new_rules, first_rule, lengths).sum(axis=1)]
        )
        symbols[selected] = (n_symbols + np.cumsum(meets_min_count) - 1)[pair_ids]
        is_active[selected] = is_active[selected + 1]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[selected + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        is_active = is_active[keep_indices]


def _symbol_lengths(
    symbols: np.ndarray, first_rule: int, expansion_lengths: np.ndarray
) -> np.ndarray:
    return np.append(1, expansion_lengths).take(symbols - (first_rule - 1), mode="clip")


def _find_pair_positions(symbols: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Return the start positions of active pairs. Pairs overlap in a run of one symbol, so every second is skipped."""
    is_countable = is_active[:-1].copy()
    repeat_positions = np.flatnonzero(symbols[1:] == symbols[:-1])
    indices = np.arange(len(repeat_positions))
    is_countable[
        repeat_positions[
            (indices - arrays.run_start_indices(repeat_positions - indices)) % 2 == 1
        ]
    ] = False
    return np.flatnonzero(is_countable)


def _select_non_overlapping(priorities: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping pairs with positive priority, highest first, and return their positions."""
    padded = np.pad(priorities, 1)
    left_is_higher = priorities < padded[:-2]
    right_is_higher = priorities < padded[2:]
    is_pending = padded > 0
    is_selected = np.zeros(len(padded), bool)
    while is_pending.any():
        is_selected[1:-1] |= is_pending[1:-1] & ~(
            left_is_higher & is_pending[:-2] | right_is_higher & is_pending[2:]
        )
        is_pending[1:-1] &= ~(is_selected[:-2] | is_selected[1:-1] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])


def _pack_bits(values: np.ndarray, bits: int) -> bytes:
    bit_matrix = np.unpackbits(
        values.astype(ID_TYPE).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def _unpack_bits(content: np.ndarray, count: int, bits: int) -> np.ndarray:
    words = np.ndarray(len(content) + 1, "<i8", np.pad(content, (0, 8)), strides=(1,))
    bit_offsets = np.arange(count) * bits
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << bits) - 1)
