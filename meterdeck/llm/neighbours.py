"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. A query probes
cells in order of summed distance (negated inner product) until it has enough candidates, which are then reranked
by exact score. Cells are concatenated and split into equal-sized shards, so a skewed cell is spread over several
tasks. Each query is routed only to the shards containing its probed cells, with a bitmap marking those cells.
Vectors are stored and shuffled in their input precision and multiplied in double precision.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterdeck.llm import arrays, tasks

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 32
_KMEANS_ITERATIONS = 10
_QUERIES_PER_TASK = 4096
_MATMUL_BATCH_ROWS = 256
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Cell `i * len(second) + j` corresponds to the pair `first[i]`, `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.split(vectors, [self.first.shape[1]], axis=1)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.split(query, [self.first.shape[1]])
        return -(self.first @ left), -(self.second @ right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by ascending summed distance. The heap holds only the frontier of the two sorted lists."""
        row_distances, column_distances = self.distances(query)
        rows = np.argsort(row_distances, kind="stable").tolist()
        columns = np.argsort(column_distances, kind="stable").tolist()
        sorted_row_dists = row_distances[rows].tolist()
        sorted_col_dists = column_distances[columns].tolist()
        frontier = [(sorted_row_dists[0] + sorted_col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier,
                    (sorted_row_dists[row + 1] + sorted_col_dists[0], row + 1, 0),
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        sorted_row_dists[row] + sorted_col_dists[column + 1],
                        row,
                        column + 1,
                    ),
                )


@dataclass(frozen=True)
class MultiIndex:
    """A sharded inverted multi-index.

    `entries` holds every indexed row with its `cell`, `place` (the cell's ordinal among non-empty cells) and `shard`.
    `cell_bounds` holds the cumulative row counts by cell. There are at most about a million cells.
    """

    dimensions: int
    codebooks: Codebooks
    cell_bounds: np.ndarray
    shard_rows: int
    entries: DataFrame

    def __len__(self) -> int:
        return int(self.cell_bounds[-1])


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, shard_rows: int = 8192
) -> MultiIndex:
    """Index all valid (`vec_id`, `embedding`) rows, fitting the centroids on at most `sample_size` of them.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain a null or non-finite value,
    or differ from the most common dimension. Duplicate rows are indexed once. Other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors)
    most_common_size = (
        rows.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, n_rows = most_common_size or (1, 0)
    rows = rows.where(F.size("vector") == dimensions)
    sample = _to_matrix(
        _sample_vectors(rows, n_rows, sample_size).toArrow()["vector"], dimensions
    )
    n_centroids = min(1 + math.isqrt(n_rows // _ENTRIES_PER_CELL), MAX_CENTROIDS)
    codebooks = Codebooks(
        *(
            _fit_centroids(half, n_centroids)
            for half in np.array_split(sample, 2, axis=1)
        )
    )

    def assign_cells(batches):
        for batch in batches:
            cells = codebooks.cells_of(_to_matrix(batch["vector"], dimensions))
            yield {"vec_id": batch["vec_id"], "vector": batch["vector"], "cell": cells}

    entries = tasks.checkpoint_and_clean_shuffle(
        tasks.map_batches(
            rows, assign_cells, f"{rows.schema.toDDL()}, cell int"
        ).distinct()
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    cell_bounds = arrays.lengths_to_offsets(cell_sizes)
    nonempty_cells = np.flatnonzero(cell_sizes).astype(np.int32)
    cell_ordinals = np.arange(len(nonempty_cells), dtype=np.int32)
    cell_lookup = pa.table(
        {
            "cell": nonempty_cells,
            "place": cell_ordinals,
            "first": cell_bounds[nonempty_cells],
            "size": cell_sizes[nonempty_cells],
        }
    )
    shard = F.floor(
        (F.col("first") + F.pmod(F.xxhash64("vec_id", "vector"), "size")) / shard_rows
    ).alias("shard")
    joined = tasks.broadcast_or_salted_join(
        entries, vectors.sparkSession.createDataFrame(cell_lookup), ["cell"]
    )
    sharded = joined.select(shard, "cell", "place", "vec_id", "vector")
    return MultiIndex(dimensions, codebooks, cell_bounds, shard_rows, sharded)


def search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    """Find the top `k` of at least `depth` candidates for each valid (`vec_id`, `embedding`) row of `queries`.

    Returns `query_id`, `rank` (1-based), `vec_id`, `score` (the exact inner product in double precision) and the
    entry's `cell`. Ties are broken by the smaller id, and a query's own id is excluded. An id shared by several rows
    is returned once, with its highest score. Setting `depth` to the index size gives an exhaustive search.
    """
    rows = _filter_valid_vectors(queries).where(F.size("vector") == index.dimensions)
    cell_ordinals = arrays.lengths_to_offsets(np.diff(index.cell_bounds) > 0)
    layout = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.cell_bounds.tolist(), cell_ordinals)
    )
    route = partial(
        _route_query,
        layout=layout,
        shard_rows=index.shard_rows,
        depth=max(depth, k + 1),
    )
    # Queries are small but expensive to route, so fix the partition count to stop AQE from coalescing by size.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        rows.withColumnRenamed("vec_id", "query_id")
        .distinct()
        .repartition(n_partitions)
    )
    probes = tasks.map_rows(
        rows,
        route,
        f"{rows.schema.toDDL()}, shard long, first_place int, visited binary",
    )
    query = F.struct("query_id", "vector")
    salted_inputs = tasks.salt_by_load(
        index.entries,
        tasks.checkpoint_and_clean_shuffle(probes),
        "shard",
        query,
        F.lit(1),
        _QUERIES_PER_TASK,
    )
    rerank = partial(_rerank, dimensions=index.dimensions, k=k)
    candidates = tasks.map_cogroups(
        *salted_inputs, ["shard", "salt"], rerank, _NEIGHBOUR_SCHEMA
    )

    best_score_aggs = (
        F.max("score").alias("score"),
        F.max_by("cell", "score").alias("cell"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        candidates.groupBy("query_id", "vec_id")
        .agg(*best_score_aggs)
        .withColumn("rank", rank)
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "cell"
    )


def depth_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    trials: int = 256,
) -> int:
    """Estimate the search depth needed to reach the target `recall` from a sample of at most `trials` queries.

    The ground truth comes from an exhaustive search for the sampled queries. Clustered vectors need only a small
    fraction of the index to be scanned, while unstructured vectors need most of it.
    """
    rows = _filter_valid_vectors(queries).where(F.size("vector") == index.dimensions)
    sample = tasks.checkpoint_and_clean_shuffle(
        _sample_vectors(rows, rows.count(), trials).withColumnRenamed(
            "vector", "embedding"
        )
    )
    ground_truth = (
        search(index, sample, k, len(index))
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    vectors = dict(sample.collect())
    cell_sizes = np.diff(index.cell_bounds)
    depths = []
    for query_id, cells in ground_truth.collect():
        distances = np.add.outer(
            *index.codebooks.distances(np.array(vectors[query_id]))
        ).ravel()
        depths += [
            cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            for cell in cells
        ]
    return int(np.quantile(depths, recall, method="higher")) if depths else k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector).where(
        F.col("vec_id").isNotNull()
    )
    return rows.where(
        F.forall("vector", is_finite) & F.exists("vector", lambda value: value != 0)
    )


def _sample_vectors(rows: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 52)) / (
        1 << 52
    )
    return (
        rows.where(sample_key * n_rows < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )


def _to_matrix(vectors, dimensions: int) -> np.ndarray:
    return (
        arrays.flatten_list_column(vectors)[0]
        .astype(np.float64, copy=False)
        .reshape(-1, dimensions)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.array_split(points, 1 + len(points) // _MATMUL_BATCH_ROWS)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations. Centroid quality affects only search cost, not correctness."""
    if points.size == 0:
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _route_query(query: dict, layout, shard_rows: int, depth: int) -> Iterator[dict]:
    """Yield the query once per probed shard, with a bitmap over the non-empty cells starting at `first_place`."""
    codebooks, cell_bounds, cell_ordinals = layout.value
    cells_by_shard = defaultdict(list)
    n_candidates = 0
    for cell in codebooks.traverse(np.array(query["vector"])):
        start = cell_bounds[cell]
        stop = cell_bounds[cell + 1]
        if stop > start:
            for shard in range(start // shard_rows, (stop - 1) // shard_rows + 1):
                cells_by_shard[shard].append(cell)
        n_candidates += stop - start
        if n_candidates >= depth:
            break
    for shard, cells in cells_by_shard.items():
        first_ordinal = cell_ordinals[min(cells)]
        bitmap = np.packbits(
            np.bincount(cell_ordinals[cells] - first_ordinal)
        ).tobytes()
        yield {**query, "shard": shard, "first_place": first_ordinal, "visited": bitmap}


def _probed_cell_mask(visits: pa.Table, cell_ordinals: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which of the cells in `cell_ordinals` each row of `visits` probes."""
    bitmaps, byte_offsets = arrays.unpack(visits["visited"])
    bit_offsets = cell_ordinals - visits["first_place"].to_numpy()[:, None]
    in_range = (bit_offsets >= 0) & (bit_offsets < 8 * np.diff(byte_offsets)[:, None])
    return in_range & np.unpackbits(bitmaps).view(bool).take(
        8 * byte_offsets[:-1, None] + bit_offsets, mode="clip"
    )


def _rerank(entries: pa.Table, visits: pa.Table, dimensions: int, k: int) -> dict:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    results = {"query_id": [], "vec_id": [], "score": [], "cell": []}
    if len(entries) == 0 or len(visits) == 0:
        return results
    entries = _prune_duplicate_vectors(entries, dimensions, k)
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    cell_ordinals, entry_cell_idx = np.unique(
        entries["place"].to_numpy(), return_inverse=True
    )
    max_abs_value = np.abs(vectors).max()
    for start in range(0, len(visits), _MATMUL_BATCH_ROWS):
        batch = visits.slice(start, _MATMUL_BATCH_ROWS)
        query_ids, queries = batch["query_id"].to_numpy(), _to_matrix(
            batch["vector"], dimensions
        )
        is_candidate = _probed_cell_mask(batch, cell_ordinals)[:, entry_cell_idx] & (
            query_ids[:, None] != ids
        )

        # Rounding error in a matrix product varies by position, so use it only to prune candidates before rescoring.
        approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        kth = max(len(ids) - k, 0)
        tolerance = (
            4
            * dimensions
            * np.finfo(float).eps
            * max_abs_value
            * np.abs(queries).sum(axis=1)
        )
        query_idx, entry_idx = np.nonzero(
            is_candidate
            & ~(
                approx_scores
                < (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
            )
        )
        scores = sum(
            queries[query_idx, dim] * vectors[entry_idx, dim]
            for dim in range(dimensions)
        )
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - arrays.run_start_indices(query_idx[order]) < k
        ]
        for name, values in zip(
            results,
            (
                query_ids[query_idx[top_k]],
                ids[entry_idx[top_k]],
                scores[top_k],
                cells[entry_idx[top_k]],
            ),
        ):
            results[name].append(values)
    return {name: np.concatenate(parts) for name, parts in results.items()}


def _prune_duplicate_vectors(entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Keep the k + 1 smallest ids in each group of identical vectors, since no others can reach the top `k`."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    group_ids = (
        arrays.pack(vectors.ravel(), np.arange(len(ids) + 1) * dimensions)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, group_ids))
    order = order[arrays.run_offsets(group_ids[order], ids[order])[:-1]]
    return entries.take(
        order[np.arange(len(order)) - arrays.run_start_indices(group_ids[order]) <= k]
    )
