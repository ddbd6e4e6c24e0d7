"""Tests on synthetic data that feature bundling reduces histogram work without changing trees."""

import numpy as np
import pyarrow as pa

from shelfcast.functions.matrices import from_matrix
from shelfcast.models import bundles
from shelfcast.models.binning import CodedColumn, ValueCounts, to_bins
from shelfcast.models.blocks import TaskBlocks, to_blocks
from shelfcast.models.boosted import point_output, quantile_outputs
from shelfcast.models.growing import fit_boosters
from shelfcast.models.routing import find_nodes
from shelfcast.models.trees import Split, Tree
from tests.support import measure_peak_bytes

DAY, NOISE = np.random.default_rng(3).integers(0, 60, (2, 40_001))
BINS = np.array([DAY % 7, DAY // 7, NOISE, DAY % 2], np.uint8)


def test_only_correlated_features_are_bundled():
    feature_bundles = bundles.to_bundles(BINS)
    assert [bundle.features for bundle in feature_bundles] == [[0, 1, 3], [2]]
    for bundle in feature_bundles:
        assert np.array_equal(bundle.bins[:, bundle.codes], BINS[bundle.features])


def test_bundled_rows_are_routed_to_correct_leaves():
    tree = Tree([[Split(0, 1, 3, 1.0)], [Split(1, 2, 20, 1.0)], [Split(0, 0, 2, 1.0)]])
    expected = np.where(BINS[1] > 3, np.where(BINS[2] > 20, 6, 4), BINS[0] > 2)
    deep = Tree(
        [[Split(k, (k + d) % 3, k % 6, 1.0) for k in range(2**d)] for d in range(6)]
    )
    trees = [
        tree,
        Tree([[], []]),
        deep,
        Tree(deep.levels[:5]),
        Tree(deep.levels[:5]),
        Tree(),
    ]
    actual = find_nodes(bundles.to_bundles(BINS), trees)
    assert np.array_equal(actual[0], expected)
    assert np.array_equal(actual, [t.leaves(BINS) for t in trees])


def test_bundling_does_not_change_fitted_trees(monkeypatch):
    inputs = from_matrix(BINS.T.astype("float32"))
    label = np.float32(DAY % 7 * (NOISE // 20))
    batch = pa.record_batch(
        {"group": np.zeros(len(DAY), int), "inputs": inputs, "label": label}
    )
    outputs = {**point_output(n_trees=8), **quantile_outputs([0.9], n_trees=8)}
    bundled = fit_boosters(TaskBlocks(to_blocks([batch])), outputs)
    monkeypatch.setattr(bundles, "ROWS_PER_CODE", len(DAY))
    assert fit_boosters(TaskBlocks(to_blocks([batch])), outputs) == bundled


def test_encoded_column_counts_and_bins_match_raw_column():
    column = np.array([0.0, -0.0, np.nan, np.inf, 2.5, 2.5, -np.inf, -1], np.float32)
    encoded = CodedColumn.of(column)
    counts = ValueCounts.of(column)
    assert np.array_equal(encoded.counts(), counts)
    assert np.array_equal(
        encoded.bins(counts.edges()), to_bins(column[None], [counts.edges()])[0]
    )


def test_independent_features_are_not_bundled_in_large_block():
    first, second = np.random.default_rng(8).integers(0, 36, (2, 600_000), np.uint8)
    feature_bundles = bundles.to_bundles([first, second, first // 2])
    assert [bundle.features for bundle in feature_bundles] == [[0, 2], [1]]


def test_rejects_high_cardinality_bundle_without_pairing_all_rows():
    day, noise = (
        bundles.Bundle.of(*column) for column in enumerate(np.uint8([DAY, NOISE]))
    )
    assert day.joined(noise, 100) is day.joined(noise, 3599) is None
    assert day.joined(noise, 3600).n_codes == 3600
    assert measure_peak_bytes(lambda: day.joined(noise, 100)) < 2 * len(DAY)
