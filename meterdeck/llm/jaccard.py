"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the product of A and its transpose contains every pairwise
intersection size. Two rows are linked if their similarity meets the threshold. Only the parts of the product that
can contain a link are computed:

1. Prefix filtering: each row's shingles are sorted by ascending document frequency. Linked rows must share a
   column in their prefixes, whose lengths depend on the set sizes. Most rows have only unique shingles in their
   prefix and are pruned.
2. Deduplication: identical rows are collapsed into one.
3. Blocking: each prefix column picks a representative row, and columns with the same representative form a block.
4. Clique detection: in a large block, rows within half the maximum distance of a common centre are pairwise linked
   by the triangle inequality, so their links are counted without a matrix multiplication.
5. Tiled multiplication: the rest of each block is multiplied in tiles of bounded size. Each tile computes the
   overlaps, drops pairs below the minimum overlap for their sizes, and emits one record per row, not per pair.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.llm import arrays, exchange, tasks
from meterdeck.llm.chunks import CHUNK_BYTES, Chunk, ChunkedCorpus, WordSpans
from meterdeck.llm.components import local_connected_components, connected_components
from meterdeck.operators.joins import join_salted

_BYTES_PER_WORD = 6
_ENTRIES_PER_ROW = 512
_PANEL_CELLS = 1 << 21
# Use dense multiplication for columns shared by more than 1 / _DENSE_RATIO of a tile's pairs.
_DENSE_RATIO = 256
_MATRIX_ROW_SCHEMA = (
    "doc_id long, n_shingles long, set_id string, n_leading int, columns array<long>"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 1024,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cluster documents by linking those whose word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of other rows linked to it). Text is split on ASCII whitespace, A-Z is
    lowercased, and shingles are compared by 64-bit hash.

    A text with fewer than `shingle_words` words yields one shingle. A text that is null or has no words has no
    shingles and no links. Duplicate rows link to each other, and rows with the same id share a component. A row
    with a null id has no links and no component. Other columns are ignored.

    Exact and very close duplicates are processed in linear time. Texts that are similar but too far apart to form
    a clique need quadratic computation, distributed over tiles of about `tile_rows` by `tile_rows`.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    corpus = ChunkedCorpus(
        docs.select(F.col("doc_id").alias("doc_id"), "text"), chunk_bytes
    )
    doc_freqs = exchange.count_keys(
        corpus,
        partial(_distinct_shingles_per_doc, width=shingle_words),
        _BYTES_PER_WORD,
    )
    rows = tasks.checkpoint_and_clean_shuffle(
        corpus.scan_with(
            doc_freqs,
            partial(_build_matrix_rows, width=shingle_words, ratio=ratio),
            _MATRIX_ROW_SCHEMA,
        )
    )

    set_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "n_leading", "columns")
    ]
    sets = rows.where(F.col("set_id").isNotNull()).groupBy("set_id")
    sets = tasks.checkpoint_and_clean_shuffle(
        sets.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *set_aggs
        )
    )
    members = _assign_blocks(sets)
    cliques = _find_cliques(members, ratio, tile_rows)
    tile_edges = tasks.map_groups(
        _tiles(members, cliques, tile_rows),
        ["block", "upper", "lower"],
        partial(_multiply_tile, ratio=ratio),
        "set_id string, first_id long, partner_id long, n_links long",
    )
    edges = tasks.checkpoint_and_clean_shuffle(
        tile_edges.unionByName(_build_clique_edges(cliques))
    )
    return _build_document_results(
        rows.select("doc_id", "n_shingles", "set_id"), sets, edges
    )


def keep_one_per_component(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate cluster.

    Documents with no words or a null id never match and are retained. All columns pass through unchanged.
    """
    linked_docs = jaccard_components(docs, shingle_words, threshold).where(
        F.col("n_links") > 0
    )
    is_first = F.col("doc_id") == F.col("component_id")
    duplicate_ids = linked_docs.groupBy("doc_id").agg(
        F.bool_and(is_first).alias("is_first"), F.count("*").alias("n_rows")
    )
    duplicate_ids = tasks.checkpoint_and_clean_shuffle(
        duplicate_ids.where(~F.col("is_first") | (F.col("n_rows") > 1)).drop("n_rows")
    )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    deduplicated = join_salted(rows, duplicate_ids, ["doc_id"], "left_anti")
    if duplicate_ids.where("is_first").count():
        repeated_rows = join_salted(
            rows, duplicate_ids.where("is_first"), ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return deduplicated.select("row.*")


def _build_incidence_matrix(
    chunk: Chunk, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's sorted distinct shingle hashes and the row and column indices of its nonzero entries."""
    is_uppercase = (chunk.data >= ord("A")) & (chunk.data <= ord("Z"))
    words = WordSpans(chunk.data | is_uppercase.view(np.uint8) << 5, chunk.bounds)
    lengths = np.diff(words.bounds)
    # Pad short texts with empty words so that they yield one shingle.
    padded_lengths = np.where(lengths > 0, lengths.clip(width), 0)
    hashes = np.insert(
        words.hashes, np.repeat(words.bounds[1:], padded_lengths - lengths), 0
    )
    counts = (padded_lengths - width + 1).clip(0)
    shingles = arrays.window_hashes(hashes, width)[
        arrays.concat_ranges(arrays.lengths_to_offsets(padded_lengths)[:-1], counts)
    ]
    keys, columns = np.unique(shingles, return_inverse=True)
    packed_coords = arrays.distinct(
        np.repeat(np.arange(len(counts)), counts) << 32 | columns
    )
    return keys, packed_coords >> 32, packed_coords & 0xFFFFFFFF


def _distinct_shingles_per_doc(chunk: Chunk, width: int) -> np.ndarray:
    keys, _, columns = _build_incidence_matrix(chunk, width)
    return keys[columns]


def _build_matrix_rows(
    chunk: Chunk, counted: pa.Table, width: int, ratio: Fraction
) -> dict:
    """Return each document's shingle count and, for link candidates, its shared shingles ordered rarest first."""
    keys, rows, columns = _build_incidence_matrix(chunk, width)
    doc_ids = arrays.whole(chunk.table["row"]).field("doc_id")
    doc_freqs = exchange.key_totals(counted)
    is_shared = doc_freqs[columns] > 1
    sizes = np.bincount(rows, minlength=len(doc_ids))
    n_shared = np.bincount(rows[is_shared], minlength=len(doc_ids))
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    is_candidate = (
        (sizes > 0)
        & (n_shared >= min_overlap)
        & doc_ids.is_valid().to_numpy(zero_copy_only=False)
    )

    entry_mask = is_shared & is_candidate[rows]
    rows = rows[entry_mask]
    columns = columns[entry_mask]
    shared_shingles = keys[
        columns[np.argsort(rows << 32 | doc_freqs[columns], kind="stable")]
    ].view(np.int64)
    offsets = arrays.lengths_to_offsets(n_shared * is_candidate)
    set_ids = [None] * len(doc_ids)
    for row in np.flatnonzero(is_candidate):
        # A set with a unique shingle cannot have an exact duplicate, so identify it by chunk and row number.
        shingles = shared_shingles[offsets[row] : offsets[row + 1]]
        set_ids[row] = (
            xxhash.xxh3_128_hexdigest(shingles)
            if len(shingles) == sizes[row]
            else f"{chunk.number}:{row}"
        )
    return {
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "set_id": set_ids,
        "n_leading": (n_shared - min_overlap + 1) * is_candidate,
        "columns": arrays.lists(shared_shingles, offsets),
    }


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix column with another set, with their blocking keys in `blocks`."""
    prefixes = sets.select(
        "set_id", F.explode(F.slice("columns", 1, F.col("n_leading"))).alias("column")
    )
    block_keys = prefixes.groupBy("column").agg(
        F.min(F.xxhash64("set_id")).alias("block"), F.count("*").alias("n_sets")
    )
    assignments = join_salted(
        prefixes, block_keys.where(F.col("n_sets") > 1), ["column"]
    )
    blocks = assignments.groupBy("set_id").agg(F.collect_set("block").alias("blocks"))
    return tasks.checkpoint_and_clean_shuffle(
        sets.drop("n_leading").join(blocks, "set_id")
    )


def _row_weight() -> Column:
    """Return a row's weight for tile sizing. The minimum weight bounds a tile's row count as well as its entries."""
    return F.greatest(F.size("columns"), F.lit(_ENTRIES_PER_ROW))


def _stripe_id(n_stripes: Column | str) -> Column:
    return F.pmod(F.xxhash64("set_id", "block"), n_stripes)


def _find_cliques(members: DataFrame, ratio: Fraction, tile_rows: int) -> DataFrame:
    """Hash-partition large blocks into stripes and assign one `clique` to each set near a stripe's centre."""
    block_rows = members.withColumn("block", F.explode("blocks")).drop("blocks")
    stripe_counts = block_rows.groupBy("block").agg(
        F.ceil(F.sum(_row_weight()) / (_ENTRIES_PER_ROW * tile_rows)).alias("n_stripes")
    )
    large_block_rows = tasks.broadcast_or_salted_join(
        block_rows, stripe_counts.where(F.col("n_stripes") > 1), ["block"]
    )
    memberships = tasks.map_groups(
        large_block_rows.withColumn("stripe", _stripe_id("n_stripes")),
        ["block", "stripe"],
        partial(_find_sets_near_centre, ratio=ratio),
        "set_id string, first_id long, copies long, clique string",
    )
    return tasks.checkpoint_and_clean_shuffle(
        memberships.groupBy("set_id", "first_id", "copies").agg(
            F.min("clique").alias("clique")
        )
    )


def _find_sets_near_centre(stripe: pa.Table, ratio: Fraction) -> dict:
    """Return the sets within half the maximum Jaccard distance of the stripe's centre.

    The centre is the set of columns present in most rows, so stripes of one near-duplicate cluster share a centre.
    """
    columns, offsets = arrays.flatten_list_column(stripe["columns"])
    keys, inverse, counts = np.unique(columns, return_inverse=True, return_counts=True)
    in_centre = 2 * counts > len(stripe)
    overlap = np.diff(arrays.lengths_to_offsets(in_centre[inverse])[offsets])
    union = stripe["n_shingles"].to_numpy() + in_centre.sum() - overlap
    members = stripe.filter(
        2 * (union - overlap) * ratio.denominator
        <= union * (ratio.denominator - ratio.numerator)
    )
    member_columns = {name: members[name] for name in ("set_id", "first_id", "copies")}
    return {
        **member_columns,
        "clique": [xxhash.xxh3_128_hexdigest(keys[in_centre])] * len(members),
    }


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    clique_stats = cliques.groupBy("clique").agg(
        F.min("first_id").alias("partner_id"), F.sum("copies").alias("n_docs")
    )
    n_links = (F.col("n_docs") - F.col("copies")).alias("n_links")
    return tasks.broadcast_or_salted_join(cliques, clique_stats, ["clique"]).select(
        "set_id", "first_id", "partner_id", n_links
    )


def _tiles(members: DataFrame, cliques: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each set to every tile it belongs to. A tile is a pair of stripes from one block.

    The last stripes of a large block are reserved for its largest clique and are never paired with each other.
    """
    members = tasks.checkpoint_and_clean_shuffle(
        members.join(cliques.select("set_id", "clique"), "set_id", "left")
    )
    block_rows = members.withColumn("block", F.explode("blocks"))
    capacity = _ENTRIES_PER_ROW * tile_rows
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("entries", "clique"))
    )
    layouts = (
        block_rows.groupBy("block", "clique")
        .agg(F.sum(F.least(_row_weight(), F.lit(capacity))).alias("entries"))
        .groupBy("block")
        .agg(
            F.sum("entries").alias("total"),
            largest_clique["entries"].alias("inner"),
            largest_clique["clique"].alias("largest"),
        )
        .where(F.col("total") > capacity)
    )
    clique_weight = F.zeroifnull("inner")
    n_clique_stripes = F.ceil(clique_weight / capacity)
    n_other_stripes = F.ceil((F.coalesce("total", F.lit(1)) - clique_weight) / capacity)
    in_largest_clique = F.col("clique") == F.col("largest")
    n_paired_stripes = F.when(in_largest_clique, n_other_stripes).otherwise(
        n_other_stripes + n_clique_stripes
    )
    return (
        tasks.broadcast_or_salted_join(
            block_rows, tasks.checkpoint_and_clean_shuffle(layouts), ["block"], "left"
        )
        .withColumn(
            "stripe",
            F.when(
                in_largest_clique, n_other_stripes + _stripe_id(n_clique_stripes)
            ).otherwise(_stripe_id(n_other_stripes)),
        )
        .withColumn(
            "other",
            F.explode(
                F.when(n_paired_stripes > 0, F.sequence(F.lit(0), n_paired_stripes - 1))
            ),
        )
        .withColumns(
            {
                "upper": F.least("stripe", "other"),
                "lower": F.greatest("stripe", "other"),
            }
        )
        .withColumn(
            "earlier_blocks", F.filter("blocks", lambda block: block < F.col("block"))
        )
        .drop("blocks", "total", "inner", "largest", "other")
    )


class _Sparse(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def where(self, mask: np.ndarray) -> "_Sparse":
        return _Sparse(self.rows[mask], self.columns[mask], self.height)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.columns, columns)
        counts = np.searchsorted(self.columns, columns, "right") - starts
        panel = np.zeros((len(columns), self.height), np.float32)
        panel[
            np.repeat(np.arange(len(columns)), counts),
            self.rows[arrays.concat_ranges(starts, counts)],
        ] = 1
        return panel


def intersection_sizes(
    sets: pa.ChunkedArray, in_left: np.ndarray, in_right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets selected by the `in_left` and `in_right` masks."""
    values, offsets = arrays.flatten_list_column(sets)
    encoded = pa.array(values).dictionary_encode()
    columns, order = arrays.sort_with_indices(encoded.indices.to_numpy())
    rows = arrays.parent_indices(offsets)[order]
    left, right = (
        _Sparse((np.cumsum(mask) - 1)[rows], columns, int(mask.sum())).where(mask[rows])
        for mask in (in_left, in_right)
    )
    left_counts, right_counts = (
        np.bincount(side.columns, minlength=len(encoded.dictionary))
        for side in (left, right)
    )
    product = np.zeros((left.height, right.height), np.int64)

    is_dense = left_counts * right_counts * _DENSE_RATIO > product.size
    dense_columns = np.flatnonzero(is_dense)
    panel_width = 1 + _PANEL_CELLS // len(in_left)
    for panel_start in range(0, len(dense_columns), panel_width):
        panel = dense_columns[panel_start : panel_start + panel_width]
        product += (left.dense(panel).T @ right.dense(panel)).astype(np.int64)

    left, right_offsets = left.where(
        ~is_dense[left.columns]
    ), arrays.lengths_to_offsets(right_counts)
    batch_offsets = arrays.run_offsets(
        np.cumsum(right_counts[left.columns]) // _PANEL_CELLS
    )
    for start, stop in zip(batch_offsets[:-1], batch_offsets[1:]):
        columns = left.columns[start:stop]
        right_rows = right.rows[
            arrays.concat_ranges(right_offsets[columns], right_counts[columns])
        ]
        flat_indices = (
            np.repeat(left.rows[start:stop], right_counts[columns]) * right.height
            + right_rows
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def _multiply_tile(tile: pa.Table, ratio: Fraction) -> dict:
    """Return the local component root and the number of linked documents for each set with links in the tile."""
    stripes, sizes, copies = (
        tile[name].to_numpy() for name in ("stripe", "n_shingles", "copies")
    )
    in_left, in_right = (
        stripes == tile[name][0].as_py() for name in ("upper", "lower")
    )
    left = np.flatnonzero(in_left)
    right = np.flatnonzero(in_right)

    # Solve overlap / (a + b - overlap) >= ratio for the overlap, which cannot exceed the size of the smaller set.
    a, b = sizes[left, None], sizes[right]
    min_overlap = -(-(a + b) * ratio.numerator // (ratio.numerator + ratio.denominator))
    is_link = (min_overlap <= np.minimum(a, b)) & (
        (left[:, None] < right) | ~in_left[right]
    )
    cliques = (
        arrays.whole(tile["clique"])
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_link &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    if is_link.any():
        # Count a pair only in the first block it shares, to avoid double counting.
        is_link &= intersection_sizes(tile["earlier_blocks"], in_left, in_right) == 0
    if is_link.any():
        is_link &= intersection_sizes(tile["columns"], in_left, in_right) >= min_overlap

    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += is_link @ copies[right]
    n_links[right] += copies[left] @ is_link
    left_matches, right_matches = np.nonzero(is_link)
    roots = local_connected_components(
        left[left_matches], right[right_matches], len(tile)
    )
    linked_rows = np.flatnonzero(n_links)
    ids = tile["first_id"].to_numpy()
    return {
        "set_id": tile["set_id"].take(linked_rows),
        "first_id": ids[linked_rows],
        "partner_id": ids[roots[linked_rows]],
        "n_links": n_links[linked_rows],
    }


def _build_document_results(
    rows: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    duplicate_links = sets.select(
        "set_id", "first_id", (F.col("copies") - 1).alias("n_links")
    )
    link_counts = duplicate_links.unionByName(edges.drop("partner_id")).groupBy(
        "set_id", "first_id"
    )
    link_counts = link_counts.agg(F.sum("n_links").alias("n_links"))
    rows = tasks.checkpoint_and_clean_shuffle(
        join_salted(rows, link_counts, ["set_id"], "left").drop("set_id")
    )

    roots = connected_components(
        rows.select("doc_id", "first_id").union(edges.select("first_id", "partner_id"))
    )
    return join_salted(
        rows, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
