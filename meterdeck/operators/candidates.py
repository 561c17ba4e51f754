"""Use a Bloom filter to find rows that may match a table too large to broadcast, without shuffling the other rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_PAGE = 16
KEYS_PER_PAGE = 64
# Caps the filter at 64 MB. The false positive rate is about 1% up to 33 million keys and rises beyond that.
MAX_PAGES = 1 << 19


def mark_candidates(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Add `_is_candidate`: true for all rows whose `keys` occur in `lookup_df` (null-safe), plus a few false positives.

    Only a Bloom filter of the keys is broadcast, with at most `MAX_PAGES` rows.
    `lookup_df` is scanned twice, or once if its row count is passed as `lookup_count`.
    """
    # Equal numbers of different types hash differently, so cast both sides to the key types of `df`.
    key_hash = F.xxhash64(
        *[
            F.col(name).try_cast(data_type)
            for name, data_type in df.select(*keys).dtypes
        ]
    )
    n_pages = min(
        1
        + (lookup_df.count() if lookup_count is None else lookup_count)
        // KEYS_PER_PAGE,
        MAX_PAGES,
    )

    def hash_bucket(shift: int, n_buckets: int) -> Column:
        return (F.shiftrightunsigned("_hash", shift) % n_buckets).cast("int")

    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [
            F.call_function("shiftleft", one, hash_bucket(shift, 64))
            for shift in (0, 6, 12)
        ],
    )
    bloom_columns = {
        "_bits": bitmask,
        "_word": hash_bucket(18, WORDS_PER_PAGE),
        "_page": hash_bucket(24, n_pages),
    }
    df, lookup_df = (
        side.withColumn("_hash", key_hash).withColumns(bloom_columns)
        for side in (df, lookup_df)
    )

    words = [
        F.bit_or(F.when(F.col("_word") == word, F.col("_bits")))
        for word in range(WORDS_PER_PAGE)
    ]
    bloom_filter = lookup_df.groupBy("_page").agg(F.array(*words).alias("_words"))
    is_candidate = (
        F.col("_words")[F.col("_word")]
        .bitwiseAND(F.col("_bits"))
        .eqNullSafe(F.col("_bits"))
    )
    marked_df = df.join(F.broadcast(bloom_filter), "_page", "left").withColumn(
        "_is_candidate", is_candidate
    )
    return marked_df.drop("_hash", "_words", *bloom_columns)


def filter_candidates(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Return only the rows flagged by `mark_candidates`."""
    return (
        mark_candidates(df, lookup_df, keys, lookup_count)
        .where("_is_candidate")
        .drop("_is_candidate")
    )
