"""Tests for the computational cost of a single boosting pass on synthetic data."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.models import routing, tallies
from shelfcast.models.bundles import Bundle
from shelfcast.models.trees import Split, Tree

N_ROWS = 70_001
SLOT, CODE, KIND = np.random.default_rng(4).integers(
    0, [[90], [256], [3]], (3, N_ROWS), np.uint8
)
SPARSE_BINS = np.where(np.arange(N_ROWS) % 50 == 0, CODE % 9, 4).astype(np.uint8)


def test_split_condition_is_evaluated_once_across_trees(monkeypatch):
    evaluation_counts = Counter()
    original_bitmaps = routing._bitmaps

    def spy_bitmaps(*args):
        bitmaps = list(original_bitmaps(*args))
        evaluation_counts.update(condition for condition, _ in bitmaps)
        return bitmaps

    monkeypatch.setattr(routing, "_bitmaps", spy_bitmaps)
    bundle = Bundle([0, 1], np.array(np.divmod(np.arange(256), 64), np.uint8), CODE)
    trees = [
        Tree([[Split(0, 0, k % 5, 1.0)], [Split(k % 2, 1, k % 70, 1.0)]])
        for k in range(140)
    ]
    nodes = routing.find_nodes([bundle], trees)
    assert np.array_equal(nodes, [tree.leaves(bundle.bins[:, CODE]) for tree in trees])
    assert len(evaluation_counts) == evaluation_counts.total() == 75


@pytest.mark.parametrize(
    ("tally", "per_row"),
    [
        (tallies.Counts(KIND, 3), np.eye(3)[KIND]),
        (tallies.Sums.of(KIND - 1.0, CODE * 1.0), np.column_stack([KIND - 1.0, CODE])),
    ],
)
def test_sparse_histograms_skip_most_frequent_code_without_changing_totals(
    tally, per_row, monkeypatch
):
    scanned_counts = []
    original_by_code = type(tally).by_code

    def spy_by_code(self, slot, n_slots, bundles):
        scanned_counts.append(len(slot) * len(bundles))
        return original_by_code(self, slot, n_slots, bundles)

    monkeypatch.setattr(type(tally), "by_code", spy_by_code)
    bundles = [
        Bundle.of(*column)
        for column in enumerate([CODE, SPARSE_BINS, KIND, SPARSE_BINS])
    ]
    for bundle, histogram in zip(
        bundles, tallies.sum_by_code(tally, SLOT, 90, bundles), strict=True
    ):
        expected = np.zeros((90, bundle.n_codes, per_row.shape[1]))
        np.add.at(expected, (SLOT, bundle.codes), per_row)
        assert np.array_equal(histogram, expected)
    assert sum(scanned_counts) < 2.1 * N_ROWS
