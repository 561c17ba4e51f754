"""NumPy and Arrow helpers for use inside Spark tasks.

Ragged arrays are stored as a flat array plus `offsets`: sequence `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    offsets = run_offsets(values)
    return np.repeat(offsets[:-1], np.diff(offsets))


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the indices covered by any of the half-open spans."""
    starts, stops = merge_spans(starts, stops)
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order. Empty spans are ignored."""
    is_nonempty = stops > starts
    starts = np.sort(starts[is_nonempty])
    stops = np.sort(stops[is_nonempty])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def mask_to_span_lists(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each sequence's maximal runs of true values as (start, stop) spans relative to that sequence."""
    boundaries = distinct(np.concatenate([run_offsets(mask), offsets]))
    is_set = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_set]
    stops = boundaries[1:][is_set]
    span_offsets = np.searchsorted(starts, offsets)
    seq_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    return lists(
        pa.StructArray.from_arrays(
            [starts - seq_starts, stops - seq_starts], ["start", "stop"]
        ),
        span_offsets,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative `keys` in ascending order and return them with their original indices.

    When a key and its index fit in one 64-bit word, sorting the packed words is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def find_matching_indices(
    probes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probes` and `sorted_hashes` for every pair of equal hashes."""
    bucket_mask = (1 << (16 * len(sorted_hashes)).bit_length()) - 1
    is_occupied = np.zeros(bucket_mask + 1, bool)
    is_occupied[sorted_hashes & bucket_mask] = True
    candidates = np.flatnonzero(is_occupied[probes & bucket_mask])
    match_starts = np.searchsorted(sorted_hashes, probes[candidates])
    match_counts = (
        np.searchsorted(sorted_hashes, probes[candidates], "right") - match_starts
    )
    return np.repeat(candidates, match_counts), concat_ranges(
        match_starts, match_counts
    )


def sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining two narrower, possibly overlapping ones."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit words."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit rolling hash for each window of `width` consecutive element hashes."""

    def combine(left, right):
        mixed = scramble(left)
        mixed += right
        mixed *= _ODD_MULTIPLIER
        return mixed

    return sliding_reduce(combine, hashes, width)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each range as a uint64, zero-padding shorter ranges."""
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    return words[starts.clip(max=len(data))] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits by summing its 8-byte blocks, each mixed with its position."""
    block_offsets = lengths_to_offsets((lengths + 7) >> 3)
    range_indices = np.cumsum(
        np.bincount(block_offsets[1:-1], minlength=block_offsets[-1])
    )
    byte_offsets = (np.arange(block_offsets[-1]) - block_offsets[range_indices]) << 3
    remaining = lengths[range_indices] - byte_offsets
    blocks = read_uint64_prefixes(data, starts[range_indices] + byte_offsets, remaining)
    prefix_sums = np.cumsum(
        scramble(scramble(scramble(blocks) + remaining.view(np.uint64)))
    )
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def records(layout: np.dtype, size: int, **fields) -> np.ndarray:
    result = np.empty(size, layout)
    for name, values in fields.items():
        result[name] = values
    return result


def lists(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    column = whole(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each sequence as one binary value, which Spark can transfer without per-element processing."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(
    column: pa.Array | pa.ChunkedArray, layout=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls are treated as empty."""
    column = whole(column).cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, layout), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(layout)
    return values, (offsets - offsets[0]) // values.itemsize


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
