"""Benchmark decontamination: find document passages that match an evaluation item.

Each item is compared with sliding windows of the same word count. Both are represented as sets of word shingles,
weighted by inverse document frequency (IDF) across the items, and fingerprinted with a 64-bit SimHash. Multi-index
hashing over blocks of the fingerprint finds every item within a Hamming radius, and these candidates are verified
by exact weighted Jaccard similarity. Windows with too few benchmark shingles to reach the threshold are pruned
before fingerprinting, which does not affect recall.

Uses only built-in DataFrame functions, so no rows are processed in Python.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.llm.tasks import (
    broadcast_or_salted_join,
    bloom_filtered_join,
    checkpoint_and_clean_shuffle,
)

_SIMHASH_BITS = 64
# Weights are scaled to integers so that sums do not depend on aggregation order.
_WEIGHT_SCALE = 100
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_WINDOW_KEYS = [*_DOCUMENT_KEYS, "start", "n_words"]


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching document windows against benchmark items.

    An exact match has Hamming distance 0. At a similarity of 0.8 the distance averages 10 and rarely exceeds 15.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    blocks: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.radius < 0:
            raise ValueError(
                "threshold must lie in (0, 1], shingle_words be positive and radius not negative"
            )
        if self.blocks not in (2, 4, 8, 16, 32):
            raise ValueError("blocks must be 2, 4, 8, 16 or 32")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the most similar window for each matching (document, item) pair.

    The output has `doc_id`, `text_hash` (to distinguish rows that share an id), `item_id`, and the window's `start`,
    `n_words`, Hamming `distance` and `similarity`. Ties go to the earliest window. Words are case-insensitive runs
    of letters and digits. Items shorter than a shingle must match word for word, and items without words never
    match. Items with identical words are deduplicated, keeping the smallest id. Other input columns are ignored.
    """
    items = benchmark.groupBy(_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = checkpoint_and_clean_shuffle(
        items.withColumns(
            {"n_words": F.size("words"), "item": F.monotonically_increasing_id()}
        )
    )
    items = items.where(F.col("n_words") > 0)
    n_items = items.count()
    shingles = items.select("item", "item_id", "n_words", _explode_shingles(settings))
    idf = F.ceil(_WEIGHT_SCALE * F.log1p(n_items / F.count("*")))
    max_weight = math.ceil(_WEIGHT_SCALE * math.log1p(max(n_items, 1)))
    weights = checkpoint_and_clean_shuffle(
        shingles.groupBy("shingle").agg(F.least(idf, F.lit(max_weight)).alias("weight"))
    )
    item_shingles = checkpoint_and_clean_shuffle(
        broadcast_or_salted_join(shingles, weights, ["shingle"])
    )
    item_fingerprints = checkpoint_and_clean_shuffle(
        simhash(item_shingles, ["item", "item_id", "n_words"])
    )

    texts = docs.select(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    min_hits = F.greatest(
        F.ceil(F.col("total") * settings.threshold / max_weight - 1e-9), F.lit(1)
    ).cast("int")
    shingle_index = item_shingles.join(
        item_fingerprints.select("item", min_hits.alias("least_hits")), "item"
    )
    shingle_index = checkpoint_and_clean_shuffle(
        shingle_index.groupBy("shingle", "n_words").agg(
            F.min("least_hits").alias("least_hits")
        )
    )
    windows = _find_candidate_windows(texts, shingle_index, settings).select(
        *_WINDOW_KEYS, _explode_shingles(settings)
    )
    # Shingles that are absent from the benchmark get the maximum IDF weight.
    window_shingles = checkpoint_and_clean_shuffle(
        broadcast_or_salted_join(windows, weights, ["shingle"], "left").fillna(
            max_weight, "weight"
        )
    )

    candidates = join_within_hamming_radius(
        checkpoint_and_clean_shuffle(simhash(window_shingles, _WINDOW_KEYS)),
        item_fingerprints,
        settings,
    )
    return _verify_candidates(
        candidates, window_shingles, item_shingles, settings.threshold
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a `contaminated` flag, the matching item count `n_items`, and the best match's `item_id` and `similarity`.

    All rows are returned, including duplicates. Rows with null or empty text are never flagged. Unflagged rows
    have a null `item_id` and a similarity of 0. Ties go to the smallest item id. Input columns pass through unless
    an added column has the same name.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
        "item_id"
    )
    matches = find_contamination(docs, benchmark, settings).groupBy(*_DOCUMENT_KEYS)
    matches = checkpoint_and_clean_shuffle(
        matches.agg(
            F.count("*").alias("n_items"),
            best_item_id,
            F.max("similarity").alias("similarity"),
        )
    )
    rows = docs.drop("contaminated", "n_items", "item_id", "similarity")
    rows = rows.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    flagged = broadcast_or_salted_join(
        rows, matches, _DOCUMENT_KEYS, "left", nulls_match=True
    ).fillna(0, ["n_items", "similarity"])
    return flagged.select(
        "row.*",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def simhash(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each key's `total` weight and `fingerprint`, a weighted majority vote on each `shingle` bit."""
    bits = [
        F.expr(
            f"IF(2 * sum(weight * getbit(shingle, {bit})) > sum(weight), shiftleft(1L, {bit}), 0L)"
        )
        for bit in range(_SIMHASH_BITS)
    ]
    fingerprint = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return shingles.groupBy(*keys).agg(
        F.sum("weight").alias("total"), fingerprint.alias("fingerprint")
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return all (window, item) pairs of equal word count whose fingerprints differ in at most `radius` bits.

    Such a pair differs in at most radius / blocks bits in at least one block (Norouzi et al., 2012), so each item
    is indexed under every value within that distance of one of its blocks.
    """
    width = _SIMHASH_BITS // settings.blocks
    values = [
        F.shiftrightunsigned("fingerprint", shift)
        for shift in range(0, _SIMHASH_BITS, width)
    ]
    blocks = F.posexplode(
        F.array(*[value.bitwiseAND((1 << width) - 1) for value in values])
    ).alias("block", "value")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(settings.radius // settings.blocks + 1)
        for bits in combinations(range(width), n_flips)
    ]
    index = (
        items.select("*", blocks)
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        .withColumnsRenamed({"fingerprint": "item_fingerprint", "total": "item_total"})
        .drop("flip")
    )
    return (
        broadcast_or_salted_join(
            windows.select("*", blocks), index, ["n_words", "block", "value"]
        )
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))),
        )
        .where(F.col("distance") <= settings.radius)
        .drop("block", "value", "fingerprint", "item_fingerprint")
        .distinct()
    )


def _words() -> Column:
    # Uppercasing, unlike lowercasing, also makes the German sharp s (U+00DF) equal to "SS".
    return F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_width(settings: MatchSettings) -> Column:
    return F.least("n_words", F.lit(settings.shingle_words))


def _hash_shingle(position: Column, width: Column, settings: MatchSettings) -> Column:
    offsets = range(settings.shingle_words)
    return F.xxhash64(
        width,
        *[
            F.when(width > offset, F.col("words")[position + offset])
            for offset in offsets
        ],
    )


def _explode_shingles(settings: MatchSettings) -> Column:
    """Explode the `words` of an item or window into distinct shingle hashes."""
    positions = F.sequence(F.lit(0), F.col("n_words") - _shingle_width(settings))
    shingles = F.transform(
        positions,
        lambda position: _hash_shingle(position, _shingle_width(settings), settings),
    )
    return F.explode(F.array_distinct(shingles)).alias("shingle")


def _find_candidate_windows(
    texts: DataFrame, shingle_index: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the windows, with their `words`, that contain at least `least_hits` shingles from same-length items."""
    widths = shingle_index.agg(F.collect_set(_shingle_width(settings))).first()[0] or [
        settings.shingle_words
    ]
    last_position = F.size("words") - F.col("width")
    shingles = (
        texts.select(*_DOCUMENT_KEYS, _words().alias("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "position",
            F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
        )
        .withColumn(
            "shingle", _hash_shingle(F.col("position"), F.col("width"), settings)
        )
        .select(
            *_DOCUMENT_KEYS, F.size("words").alias("doc_words"), "position", "shingle"
        )
    )
    hits = bloom_filtered_join(shingles, shingle_index, ["shingle"]).groupBy(
        *_DOCUMENT_KEYS, "doc_words", "n_words"
    )
    hits = hits.agg(
        F.sort_array(F.collect_set("position")).alias("hits"),
        F.min("least_hits").alias("least_hits"),
    )

    def get_starts_for_first_hit(hit: Column, index: Column) -> Column:
        last_required_hit = F.get("hits", index + F.col("least_hits") - 1)
        min_start = F.greatest(
            last_required_hit + _shingle_width(settings) - F.col("n_words"),
            F.get("hits", index - 1) + 1,
            F.lit(0),
        )
        max_start = F.least(hit, F.col("doc_words") - F.col("n_words"))
        return F.when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            F.sequence(min_start, max_start),
        )

    starts = F.explode(
        F.flatten(F.array_compact(F.transform("hits", get_starts_for_first_hit)))
    ).alias("start")
    spans_by_doc = hits.select(*_DOCUMENT_KEYS, "n_words", starts).groupBy(
        *_DOCUMENT_KEYS
    )
    spans_by_doc = checkpoint_and_clean_shuffle(
        spans_by_doc.agg(F.collect_list(F.struct("start", "n_words")).alias("windows"))
    )

    candidate_docs = broadcast_or_salted_join(
        texts,
        spans_by_doc.select(*_DOCUMENT_KEYS),
        _DOCUMENT_KEYS,
        "left_semi",
        nulls_match=True,
    )
    doc_key = F.struct(*_DOCUMENT_KEYS).alias("document")
    # Deduplicate so that repeated rows do not inflate a window's shingle weights.
    candidate_docs = candidate_docs.select(doc_key, "text").dropDuplicates(["document"])
    docs_with_spans = candidate_docs.select("document", _words().alias("words")).join(
        spans_by_doc.select(doc_key, "windows"), "document"
    )
    windows = docs_with_spans.select("document.*", "words", F.inline("windows"))
    return windows.withColumn(
        "words", F.slice("words", F.col("start") + 1, F.col("n_words"))
    )


def _verify_candidates(
    candidates: DataFrame,
    window_shingles: DataFrame,
    item_shingles: DataFrame,
    threshold: float,
) -> DataFrame:
    window_key = F.struct(*_WINDOW_KEYS).alias("window")
    pair_columns = ["item", "item_id", "distance", "total", "item_total"]
    candidate_shingles = candidates.select(window_key, *pair_columns).join(
        window_shingles.select(window_key, "shingle", "weight"), "window"
    )
    shared_shingles = broadcast_or_salted_join(
        candidate_shingles,
        item_shingles.select("item", "shingle"),
        ["item", "shingle"],
        "left_semi",
    )
    similarity = F.sum("weight") / (
        F.col("total") + F.col("item_total") - F.sum("weight")
    )
    matches = (
        shared_shingles.groupBy("window", *pair_columns)
        .agg(similarity.alias("similarity"))
        .select("window.*", "*")
    )
    details = F.struct("start", "n_words", "distance", "similarity")
    return (
        matches.where(F.col("similarity") >= threshold)
        .groupBy(*_DOCUMENT_KEYS, "item", "item_id")
        .agg(F.min_by(details, F.struct(-F.col("similarity"), "start")).alias("best"))
        .select(*_DOCUMENT_KEYS, "item_id", "best.*")
    )
