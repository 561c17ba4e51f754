"""Multi-hop shuffle that aggregates hash keys across a corpus and returns the results to each chunk.

Keys are partitioned into buckets, and a sender packs all its keys for one bucket into a single shuffle row. If
every chunk wrote to every bucket, a large corpus would produce one key per row, and a hot key's bucket would
receive rows from every chunk. Each sender's fan-out is therefore bounded. When there are more buckets than that,
keys pass through relays, which merge the partial counts of a few senders and repartition them into finer buckets.
Task input size does not grow with corpus size or key frequency; only the number of hops does, logarithmically.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import arrays, tasks
from meterdeck.llm.chunks import Chunk, ChunkedCorpus

# An index entry, mapping a key to a (chunk, slot) location in the corpus.
ENTRY_DTYPE = np.dtype([("key", np.uint64), ("chunk", np.int64), ("slot", np.int32)])
_MIN_KEYS_PER_ROW = 16
_LEAST_RECEIVERS = 16
_MAX_COUNT = np.iinfo(np.uint32).max
# `chunk` is the sender id. Relays use negative ids.
_SHUFFLE_SCHEMA = "bucket long, chunk long, keys binary, counts binary, entries binary"


class Route(NamedTuple):
    """A shuffle plan of `hops` stages with `fan_out` receivers per sender, ending in `fan_out ** hops` buckets."""

    hops: int
    fan_out: int

    @classmethod
    def plan(cls, n_bytes: int, chunk_bytes: int, bytes_per_key: int) -> "Route":
        """Plan the fewest hops such that processing a bucket takes about as much memory as processing a chunk."""
        n_buckets = 1 + 2 * n_bytes // (bytes_per_key * chunk_bytes)
        max_fan_out = max(
            chunk_bytes // (bytes_per_key * _MIN_KEYS_PER_ROW), _LEAST_RECEIVERS
        )
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_buckets)
        return cls(hops, ceil(n_buckets ** (1 / hops)))


@dataclass(frozen=True)
class Tally:
    """Distinct keys in ascending order, their counts, and the first index entry (`ENTRY_DTYPE`) per key, if any."""

    keys: np.ndarray
    counts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, entries: np.ndarray | None = None) -> "Tally":
        """Count the occurrences of each key. `keys` must include the key of every entry."""
        return cls(
            *np.unique(keys, return_counts=True),
            (
                np.empty(0, ENTRY_DTYPE)
                if entries is None
                else _first_entry_per_key(entries)
            )
        )

    def deal(self, sender: int, route: Route, hop: int) -> dict:
        """Partition the keys into one shuffle row per receiver.

        The last hop sends only the low 32 bits of each key; the bucket id substitutes for the high 32.
        """
        buckets = ((self.keys >> 32) * np.uint64(route.fan_out**hop) >> 32).astype(
            np.int64
        )
        offsets = arrays.run_offsets(buckets)
        entry_offsets = np.append(
            np.searchsorted(self.entries["key"], self.keys[offsets[:-1]]),
            len(self.entries),
        )
        return {
            "bucket": buckets[offsets[:-1]],
            "chunk": np.full(len(offsets) - 1, sender),
            "keys": arrays.pack(
                self.keys.astype(np.uint32) if hop == route.hops else self.keys, offsets
            ),
            "counts": arrays.pack(self.counts.astype(np.uint32), offsets),
            "entries": arrays.pack(self.entries, entry_offsets),
        }


def count_keys(
    corpus: ChunkedCorpus, keys_fn: Callable[[Chunk], np.ndarray], bytes_per_key: int
) -> DataFrame:
    """Count hash keys across the corpus. Use `key_totals` to read a chunk's rows of the result.

    Keys are identified by their bucket and low 32 bits, so collisions can occasionally overcount, but never undercount.
    """
    reply_schema = "bucket long, chunk long, totals binary"
    return _exchange(
        corpus,
        lambda chunk: Tally.of(keys_fn(chunk)),
        bytes_per_key,
        _compute_bucket_totals,
        _relay_totals,
        reply_schema,
    )


def key_totals(replies: pa.Table) -> np.ndarray:
    """Return the corpus-wide count for each of a chunk's distinct keys, in ascending key order."""
    return arrays.unpack(replies.sort_by("bucket")["totals"], np.uint32)[0]


def probe_index(
    corpus: ChunkedCorpus, tally_fn: Callable[[Chunk], Tally], bytes_per_key: int
) -> DataFrame:
    """Index the first entry per key, and return for each `chunk` the `entries` its keys match at other locations.

    The result may include a few false positives, so each chunk must compare the full keys itself.
    """
    return _exchange(
        corpus,
        tally_fn,
        bytes_per_key,
        _probe_bucket,
        _relay_hits,
        "chunk long, entries binary",
    )


def _exchange(
    corpus: ChunkedCorpus,
    tally_fn: Callable[[Chunk], Tally],
    bytes_per_key: int,
    reduce_fn: Callable[[pa.Table], dict],
    relay_fn: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Run the shuffle. `reduce_fn` computes a bucket's replies; `relay_fn` routes them back to a relay's senders."""
    route = Route.plan(corpus.n_bytes, corpus.chunk_bytes, bytes_per_key)
    partitioned = corpus.scan(
        lambda chunk: tally_fn(chunk).deal(chunk.number, route, hop=1), _SHUFFLE_SCHEMA
    )
    relay_inputs = []
    for hop in range(2, route.hops + 1):
        relays_per_bucket = route.fan_out ** (route.hops - hop + 1)
        relay_id = (
            -1
            - F.col("bucket") * relays_per_bucket
            - F.pmod(F.xxhash64("chunk"), F.lit(relays_per_bucket))
        )
        relay_inputs.append(
            tasks.checkpoint_and_clean_shuffle(
                partitioned.withColumn("relay", relay_id)
            )
        )
        partitioned = tasks.map_groups(
            relay_inputs[-1],
            ["relay"],
            partial(_merge_partial_counts, route=route, hop=hop),
            _SHUFFLE_SCHEMA,
        )
    replies = tasks.checkpoint_and_clean_shuffle(
        tasks.map_groups(partitioned, ["bucket"], reduce_fn, schema)
    )
    for received in reversed(relay_inputs):
        replies = replies.withColumnRenamed("chunk", "relay")
        replies = tasks.checkpoint_and_clean_shuffle(
            tasks.map_cogroups(received, replies, ["relay"], relay_fn, schema)
        )
    return replies


def _sum_counts_by_key(
    received: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, each input key's index into them, and the input row offsets."""
    keys, offsets = arrays.unpack(received["keys"], key_dtype)
    counts, _ = arrays.unpack(received["counts"], np.uint32)
    sorted_keys, order = arrays.sort_with_indices(keys)
    run_offsets = arrays.run_offsets(sorted_keys)
    sums = (
        np.diff(arrays.lengths_to_offsets(counts[order])[run_offsets])
        .clip(max=_MAX_COUNT)
        .astype(np.uint32)
    )
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[order] = arrays.parent_indices(run_offsets)
    return (
        sorted_keys[run_offsets[:-1]].astype(key_dtype),
        sums,
        inverse_indices,
        offsets,
    )


def _unpack_entries(rows: pa.Table) -> np.ndarray:
    return arrays.unpack(rows["entries"], ENTRY_DTYPE)[0]


def _first_entry_per_key(entries: np.ndarray) -> np.ndarray:
    """Deduplicate entries by key, keeping the first from the lowest chunk id. The result is sorted by key."""
    entries = entries[np.argsort(entries["chunk"], kind="stable")]
    return entries[np.unique(entries["key"], return_index=True)[1]]


def _merge_partial_counts(received: pa.Table, route: Route, hop: int) -> dict:
    keys, sums, _, _ = _sum_counts_by_key(received, np.uint64)
    return Tally(keys, sums, _first_entry_per_key(_unpack_entries(received))).deal(
        received["relay"][0].as_py(), route, hop
    )


def _compute_bucket_totals(received: pa.Table) -> dict:
    _, sums, inverse_indices, offsets = _sum_counts_by_key(received, np.uint32)
    return {
        "bucket": received["bucket"],
        "chunk": received["chunk"],
        "totals": arrays.pack(sums[inverse_indices], offsets),
    }


def _relay_totals(received: pa.Table, replies: pa.Table) -> dict:
    _, _, inverse_indices, offsets = _sum_counts_by_key(received, np.uint64)
    totals = arrays.pack(key_totals(replies)[inverse_indices], offsets)
    return {"bucket": received["bucket"], "chunk": received["chunk"], "totals": totals}


def _probe_bucket(received: pa.Table) -> dict:
    return _find_hits(
        received,
        _first_entry_per_key(_unpack_entries(received)),
        np.uint32,
        is_whole_bucket=True,
    )


def _relay_hits(received: pa.Table, replies: pa.Table) -> dict:
    return _find_hits(
        received, _unpack_entries(replies), np.uint64, is_whole_bucket=False
    )


def _find_hits(
    received: pa.Table, index: np.ndarray, key_dtype: type, is_whole_bucket: bool
) -> dict:
    """Return the index entries that match each sender's keys, excluding entries that only match themselves."""
    index = index[np.argsort(index["key"].astype(key_dtype))]
    keys, offsets = arrays.unpack(received["keys"], key_dtype)
    probe_indices, match_indices = arrays.find_matching_indices(
        keys, index["key"].astype(key_dtype)
    )
    counts = arrays.unpack(received["counts"], np.uint32)[0][probe_indices]
    senders = received["chunk"].to_numpy()[
        np.searchsorted(offsets, probe_indices, "right") - 1
    ]
    is_hit = (index["chunk"][match_indices] != senders) | (counts > 1)
    if is_whole_bucket:
        is_hit &= np.bincount(match_indices, counts)[match_indices] > 1
    run_offsets = arrays.run_offsets(senders[is_hit])
    return {
        "chunk": senders[is_hit][run_offsets[:-1]],
        "entries": arrays.pack(index[match_indices[is_hit]], run_offsets),
    }
