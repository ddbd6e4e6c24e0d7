"""Approximate nearest neighbour search using Gaussian random projections.

Implements Sun, Wang, Qin, Zhang and Lin, "SRS" (2014). The ratio of projected to true squared
distance follows a chi-square distribution. Candidates are read from a kd-tree in order of projected
distance and verified against the original vectors, stopping early once the next candidate is
unlikely to beat the current k-th nearest.

The top of the tree is fitted on a sample and partitions all rows into cells; tasks build the
subtrees. A query searches its own cell first, then only the cells that the stopping test does not
prune. Queries that reach the same leaf are verified against it as a batch.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.llm.kd_tree import KdTree, radius_candidate_mask, squared_distances
from shelfcast.llm.kernels import CHUNK_ELEMENTS, apply_kernel
from shelfcast.schema import SEED
from shelfcast.sources.scratch import Checkpoints, materialize

PROJECTIONS = 12
CONFIDENCE = 0.97
SAMPLE_ROWS = 2**16
MIN_CELLS = 16
LEAF_ROWS = 256
# Maximum number of queries that traverse the tree in one batch.
PARTY_SIZE = 1024
# Limit on the average number of vector components per task, for rows and queries separately.
TILE_VALUES = 2**22
# Relative tolerance, since projections of identical vectors may be rounded differently.
ROUNDING = 1e-20
TILE = ["cell", "shard", "block"]
FOUND = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` of ``id, vector, cell``, and the projection and tree that assign cells.

    The tree has at most one leaf per sampled row, which bounds the broadcast size.
    """

    rows: DataFrame
    projection: np.ndarray
    tree: KdTree
    tile_rows: int


def build_index(
    vectors: DataFrame,
    projections: int = PROJECTIONS,
    sample_rows: int = SAMPLE_ROWS,
    tile_values: int = TILE_VALUES,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index all valid rows, fitting the cells on at most ``sample_rows`` projected vectors.

    Keys are integers. Rows are dropped if the key is null, or the vector is null, zero, has a null
    or non-finite component, or differs from the most common dimension. Empty input is supported.
    """
    rows = _filter_valid_vectors(vectors, key, vector)
    dim_counts = rows.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    rows = rows.filter(F.size("vector") == dim)
    projection = np.random.default_rng(SEED).standard_normal((dim, projections))

    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1)))
    sampled_df = rows.filter(hash_bucket < sample_rows)
    project = partial(_project_vectors, projection)
    sampled_df = apply_kernel(sampled_df, F.col("vector"), project, "at array<double>")
    sample = (
        sampled_df.select("id", "at")
        .orderBy(hash_bucket, "id", "at")
        .limit(sample_rows)
        .toArrow()
    )
    tile_rows = max(tile_values // dim, 1)
    n_cells = max(MIN_CELLS, math.ceil(2 * n_rows / tile_rows))
    tree = KdTree(_lists_to_matrix(sample["at"], projections), n_cells)
    indexed = apply_kernel(
        rows, F.col("vector"), partial(_assign_cells, projection, tree), "cell int"
    )
    return VectorIndex(materialize(indexed), projection, tree, tile_rows)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest rows: ``query_id``, ``rank``, ``neighbour_id``, ``distance``.

    Each true neighbour is found with probability at least ``confidence``; at 1, the search is
    exhaustive. Distances are Euclidean and exact in double precision, and ties go to the smaller
    id. The row with the query's own key is excluded; if fewer than ``k`` remain, all are returned.
    Invalid queries produce no rows, and other columns are ignored. Duplicate query keys keep the
    lexicographically smallest vector; duplicate candidate keys keep the nearest.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1")
    dim, projections = index.projection.shape
    searcher = _TileSearcher(
        index.projection, k, chi_square_quantile(confidence, projections)
    )
    valid_queries = _filter_valid_vectors(queries, key, vector).filter(
        F.size("vector") == dim
    )
    valid_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    with Checkpoints() as checkpoints:
        assign_cells = partial(_assign_cells, index.projection, index.tree)
        valid_queries = materialize(
            apply_kernel(valid_queries, F.col("vector"), assign_cells, "cell int")
        )
        local_matches = _visit(
            index, valid_queries.withColumn("bound", F.lit(math.inf)), searcher
        )
        local_matches = materialize(_select_top_k(local_matches, k))

        bounds = local_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "distance AS bound"
        )
        bounded = valid_queries.join(bounds.hint("merge"), "id", "left").fillna(
            math.inf, "bound"
        )
        bound_and_vector = F.concat(
            F.array("bound"), F.col("vector").cast("array<double>")
        )
        route = partial(searcher.open_cells, index.tree)
        routed = materialize(
            apply_kernel(bounded, bound_and_vector, route, "cells array<int>")
        )
        visits = routed.withColumn(
            "cell", F.explode(F.array_remove("cells", F.col("cell")))
        )
        candidates = _visit(index, visits, searcher).unionByName(
            local_matches.drop("rank")
        )
        nearest = materialize(_select_top_k(candidates, k))
        checkpoints.retain_only(nearest)
    return nearest


def measure_recall(index: VectorIndex, queries: DataFrame, **options) -> float:
    """Return the recall of :func:`search` against exact search, or 1 if there are no neighbours."""
    with Checkpoints():
        approximate = search(index, queries, **options)
        exact = search(index, queries, **options | {"confidence": 1})
        missed = exact.join(approximate, ["query_id", "neighbour_id"], "left_anti")
        return 1 - missed.count() / max(exact.count(), 1)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(x: float) -> float:
        powers = (degrees / 2 + n for n in range(int(x) + 100))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in powers
        )

    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class _TopKNeighbours:
    """Running top-k neighbours per query, with the distance ``bounds`` new candidates must meet."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.bounds, self._k = bounds.copy(), k
        self._ids = np.zeros((len(bounds), k), np.int64)
        self._distances = np.full((len(bounds), k), np.nan)

    def of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and distance of each current neighbour of these queries."""
        row, rank = np.nonzero(~np.isnan(self._distances[queries]))
        return (
            queries[row],
            self._ids[queries[row], rank],
            self._distances[queries[row], rank],
        )

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge verified pairs into the top k, keeping the minimum distance for duplicate ids."""
        in_bound = distances <= self.bounds[queries]
        affected = np.unique(queries[in_bound])
        candidates = (queries[in_bound], ids[in_bound], distances[in_bound])
        queries, ids, distances = map(
            np.concatenate, zip(self.of(affected), candidates)
        )
        order = np.lexsort((distances, ids, queries))
        is_new_id = ids[order] != np.roll(ids[order], 1)
        order = order[is_new_id | (_rank_within_groups(queries[order]) == 0)]
        order = order[np.lexsort((distances[order], queries[order]))]
        ranks = _rank_within_groups(queries[order])
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        self._ids[queries[order], ranks] = ids[order]
        self._distances[queries[order], ranks] = distances[order]
        self.bounds[affected] = np.fmin(
            self.bounds[affected], self._distances[affected, -1]
        )


@dataclass(frozen=True)
class _TileSearcher:
    projection: np.ndarray
    k: int
    quantile: float

    def reach(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the squared projected radii beyond which the stopping test prunes candidates."""
        return self.quantile * (
            np.square(bounds) + ROUNDING * np.square(points).sum(axis=1)
        )

    def open_cells(
        self, tree: KdTree, bounds_and_vectors: pa.Array
    ) -> list[list[np.ndarray]]:
        values = _lists_to_matrix(bounds_and_vectors, len(self.projection) + 1)
        points = values[:, 1:] @ self.projection
        return [list(map(tree.leaves_within, points, self.reach(points, values[:, 0])))]

    def search_tile(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, vectors = _select_candidates(rows, len(self.projection), self.k)
        points = vectors @ self.projection
        tree = KdTree(points, math.ceil(len(points) / LEAF_ROWS))
        search_batch = partial(
            self._walk, tree, ids[tree.order], vectors[tree.order], points[tree.order]
        )
        # Each batch computes distances to all leaves at once, so larger trees use smaller batches.
        batch_size = min(
            PARTY_SIZE, TILE_VALUES // (tree.n_leaves * points.shape[1]) + 1
        )
        batches = queries.sort_by("id").combine_chunks().to_batches(batch_size)
        return pa.Table.from_batches(map(search_batch, batches), FOUND)

    def _walk(
        self, tree, ids, vectors, points, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return each query's nearest ids and distances in a tile, within its initial bound."""
        query_ids = batch["id"].to_numpy()
        query_vectors = _lists_to_matrix(batch["vector"], len(self.projection))
        query_points = query_vectors @ self.projection
        top_k = _TopKNeighbours(batch["bound"].to_numpy(), self.k)
        sq_radii = self.reach(query_points, top_k.bounds)
        for leaf, active in tree.nearest_first(query_points, sq_radii):
            mask = radius_candidate_mask(
                query_points[active], points[leaf], sq_radii[active]
            )
            mask &= query_ids[active, None] != ids[leaf]
            mask &= radius_candidate_mask(
                query_vectors[active], vectors[leaf], np.square(top_k.bounds[active])
            )
            active_idx, row = np.nonzero(mask)
            query, row = active[active_idx], leaf.start + row
            top_k.offer(
                query, ids[row], _exact_distances(query_vectors, query, vectors, row)
            )
            sq_radii[active] = self.reach(query_points[active], top_k.bounds[active])
        query, *neighbour_columns = top_k.of(np.arange(len(batch)))
        return pa.record_batch([query_ids[query], *neighbour_columns], schema=FOUND)


def _visit(index: VectorIndex, visits: DataFrame, searcher: _TileSearcher) -> DataFrame:
    """Search each visited cell in tiles, each pairing one shard of rows with one block of queries.

    This salting spreads skewed cells (many duplicate vectors, or many queries) across tasks.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / index.tile_rows).alias(name)
        )

    layout = materialize(
        count_buckets(index.rows, "shard").join(count_buckets(visits, "block"), "cell")
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        return (
            df.join(F.broadcast(layout.toDF(*layout.columns)), "cell")
            .withColumn(
                salt_col, F.pmod(F.xxhash64(F.lit(salt_col), "id"), F.col(salt_col))
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .groupBy(*TILE)
        )

    rows = group_by_tile(index.rows, "shard", "block")
    queries = group_by_tile(
        visits.select("id", "vector", "bound", "cell"), "block", "shard"
    )
    return rows.cogroup(queries).applyInArrow(
        lambda row_shard, query_block: searcher.search_tile(row_shard, query_block),
        "query_id long, neighbour_id long, distance double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    distinct = candidates.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = distinct.select("query_id", rank.alias("rank"), "neighbour_id", "distance")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(as_column(key).cast("long"), as_column(vector)).toDF(
        "id", "vector"
    )
    if rows.dtypes[1][1] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    # NaN sorts above infinity, and array_contains is null, not false, if the array holds a null.
    is_finite = (F.array_max("vector") < math.inf) & ~F.array_contains(
        "vector", -math.inf
    )
    is_nonzero = (F.array_max("vector") != 0) | (F.array_min("vector") != 0)
    return rows.filter(F.col("id").isNotNull() & is_finite & is_nonzero)


def _select_candidates(
    rows: pa.Table, dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors eligible for any top k, ordered deterministically across retries.

    Duplicate vectors tie, so only their ``k + 1`` smallest ids are needed; one may be the query's.
    """
    ids = rows["id"].to_numpy()
    vectors = _lists_to_matrix(rows["vector"], dim)
    vector_bytes = vectors.view(f"V{vectors.itemsize * dim}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    distinct = np.unique(np.column_stack([group_ids, ids]), axis=0, return_index=True)[
        1
    ]
    selected = distinct[_rank_within_groups(group_ids[distinct]) <= k]
    return ids[selected], vectors[selected]


def _exact_distances(
    query_vectors: np.ndarray, query: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances for ``(query, row)`` index pairs, in chunks to bound memory."""
    n_chunks = len(row) * vectors.shape[1] // CHUNK_ELEMENTS + 1
    chunks = zip(np.array_split(query, n_chunks), np.array_split(row, n_chunks))
    return np.sqrt(
        np.concatenate(
            [squared_distances(query_vectors[q], vectors[r]) for q, r in chunks]
        )
    )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), float).reshape(-1, dim)


def _project_vectors(projection: np.ndarray, vectors: pa.Array) -> list[list]:
    return [list(_lists_to_matrix(vectors, len(projection)) @ projection)]


def _assign_cells(
    projection: np.ndarray, tree: KdTree, vectors: pa.Array
) -> list[np.ndarray]:
    return [tree.leaf_of(_lists_to_matrix(vectors, len(projection)) @ projection)]
