"""Tests for nearest-neighbour search against brute-force distance computation."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import neighbours, queries
from shelfcast.llm.kd_tree import KdTree, squared_distances
from shelfcast.llm.neighbours import (
    build_index,
    chi_square_quantile,
    measure_recall,
    search,
)
from tests.llm.support import add_extra_columns
from tests.support import data_folder, rows_of, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, vectors):
    return make_df(spark, list(enumerate(np.asarray(vectors).tolist())), VECTOR_SCHEMA)


def compute_recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that each query has ten sorted results with exact distances."""
    rows = np.array(rows_of(result_df)).reshape(len(query_ids), 10, 4)
    n_hits = 0
    for query_id, (result_query_ids, ranks, ids, distances) in zip(
        query_ids, rows.transpose(0, 2, 1)
    ):
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_distances[query_id] = np.inf
        assert (result_query_ids == query_id).all() and ranks.tolist() == list(
            range(1, 11)
        )
        assert sorted(zip(distances, ids)) == list(zip(distances, ids))
        np.testing.assert_allclose(
            distances, exact_distances[ids.astype(int)], rtol=1e-12
        )
        n_hits += len(set(ids) & set(exact_distances.argsort(kind="stable")[:10]))
    return n_hits / (10 * len(query_ids))


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_yields_each_point_once_and_nearer_leaves_in_earlier_rounds():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    tree = KdTree(points, 30)
    query_point = np.array([0.3, -1.0, 2.0])
    traversal = tree.nearest_first(
        np.array([-query_point, query_point]), np.full(2, np.inf)
    )
    leaves = [
        tree.order[leaf] for leaf, query_indices in traversal if 1 in query_indices
    ]
    assert len(leaves) == 32 and sorted(np.concatenate(leaves)) == list(range(1000))
    leaf_ids = [np.bincount(tree.leaf_of(points[leaf])).argmax() for leaf in leaves]
    sq_distances = squared_distances(points, query_point)
    for sq_radius in np.linspace(0, 12, 49):
        leaves_in_range = set(tree.leaves_within(query_point, sq_radius))
        n_rounds = len(leaves_in_range).bit_length()
        assert (
            set(leaf_ids[: 2 ** (n_rounds - 1) - 1])
            <= leaves_in_range
            <= set(leaf_ids[: 2**n_rounds - 1])
        )
        assert set(tree.leaf_of(points[sq_distances <= sq_radius])) <= leaves_in_range
        assert len(
            list(tree.nearest_first(query_point[None], np.array([sq_radius])))
        ) == len(leaves_in_range)
    assert len(tree.leaves_within(query_point, 1)) < 16


def test_traversal_stops_when_search_radius_shrinks():
    tree = KdTree(np.random.default_rng(0).normal(size=(1000, 3)), 30)
    sq_radii = np.array([np.inf])
    traversal = tree.nearest_first(np.array([[0.3, -1.0, 2.0]]), sq_radii)
    next(traversal)
    sq_radii[0] = 0
    assert list(traversal) == []


def test_search_is_numerically_stable_for_close_vectors_far_from_origin(spark):
    vectors = 1e9 + np.random.default_rng(3).normal(size=(1200, 6))
    df = embeddings(spark, vectors)
    assert (
        compute_recall(search(build_index(df), df, confidence=1), vectors, range(1200))
        == 1
    )


def test_duplicate_keys_do_not_displace_other_tied_neighbours(spark):
    duplicates = [(n, [1.0, 1.0]) for n in (*[0] * 9, *[1] * 9, *range(2, 40))]
    df = make_df(spark, [*duplicates, (2, [1.0, 1.5]), (50, [1.0, 2.0])], VECTOR_SCHEMA)
    result_df = search(build_index(df), df.filter("vec_id IN (0, 50)"), k=3)
    assert rows_of(result_df.filter("query_id = 0"), "neighbour_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows_of(result_df.filter("query_id = 50"), "rank", "neighbour_id") == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_search_probes_few_cells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24)) + 60 * rng.normal(size=(40, 24)).repeat(
        100, axis=0
    )
    probe_counts = []
    original_visit = neighbours._visit
    monkeypatch.setattr(
        neighbours,
        "_visit",
        lambda *a: probe_counts.append(a[1].count()) or original_visit(*a),
    )
    df = embeddings(spark, vectors)
    result_df = search(build_index(df, sample_rows=500), df.filter("vec_id % 50 = 0"))
    assert compute_recall(result_df, vectors, range(0, 4000, 50)) >= 0.9
    assert sum(probe_counts) < 0.25 * 80 * neighbours.MIN_CELLS


def test_measured_recall_matches_brute_force_and_tracks_confidence(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 32))
    df = embeddings(spark, vectors)
    index = build_index(df)
    query_df = df.filter("vec_id % 30 = 0")
    true_recall = compute_recall(
        search(index, query_df, confidence=0.6), vectors, range(0, 1500, 30)
    )
    assert 0.6 <= true_recall < 0.95
    assert measure_recall(index, query_df, confidence=0.6) == pytest.approx(true_recall)


def test_search_handles_duplicate_vector_skew_across_tiles(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    result_df = search(build_index(df, tile_values=8 * 40), df.filter("vec_id % 5 = 0"))
    assert compute_recall(result_df, vectors, range(0, 900, 5)) >= 0.9
    ties = rows_of(result_df.filter("query_id = 15"), "neighbour_id")
    assert ties == [(n,) for n in range(0, 33, 3) if n != 15]


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0],
        *([1.0, x] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (3, [4.0, 4.0]),
    ]
    df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    df = add_extra_columns(df, "cell", "vector", "id", "rank")
    result_df = search(build_index(df), df.filter("vec_id NOT IN (1, 2)"))
    assert rows_of(result_df.filter("query_id != 3")) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 5.0),
    ]
    assert rows_of(result_df.filter("query_id = 3"), "rank", "neighbour_id") == [
        (1, 1),
        (2, 0),
        (3, 2),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_returns_no_rows_without_candidates(spark, vectors):
    df = embeddings(spark, vectors)
    assert search(build_index(df), df).count() == 0


def test_recall_on_embeddings_table(spark):
    data_dir = data_folder("sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert compute_recall(result_df, vectors, range(0, len(vectors), 100)) >= 0.9
