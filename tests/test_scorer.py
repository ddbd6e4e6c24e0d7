"""Tests for ensemble scoring on synthetic rows and random trees, including unsplit nodes."""

import numpy as np
import pytest

from shelfcast.models.binning import to_bins
from shelfcast.models.losses import Tweedie
from shelfcast.models.trees import MAX_DEPTH, Booster, Ensemble, Settings, Split, Tree
from tests.support import stop

EDGES = [[k + 0.5 for k in range(8)]] * 4


def random_tree(rng: np.random.Generator, depth: int) -> Tree:
    def make_level_splits(n_nodes: int) -> list[Split]:
        nodes = (node for node in range(n_nodes) if rng.random() < 0.8)
        return [Split(node, *rng.integers([3, 10]).tolist(), 1.0) for node in nodes]

    return Tree(
        [make_level_splits(2**k) for k in range(depth)],
        rng.normal(size=2**depth).tolist(),
    )


@pytest.mark.parametrize("depth", range(1, MAX_DEPTH + 1))
def test_predictions_are_exact_without_per_tree_traversal(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    trees = [random_tree(rng, depth) for _ in range(20)]
    features = rng.choice([np.nan, *range(9)], (1300, len(EDGES)))
    score = np.full(len(features), 0.3)
    for tree in trees:
        score += np.float32(tree.values)[tree.leaves(to_bins(features.T, EDGES))]
    monkeypatch.setattr(Tree, "leaves", stop)
    booster = Booster(Settings(Tweedie(), len(trees), depth=depth), 0.3, trees)
    assert np.array_equal(
        Ensemble(EDGES, {"mean": booster}).predict(features)[:, 0], np.exp(score)
    )
