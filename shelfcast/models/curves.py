"""Learning curves: booster error after each boosting iteration."""

import numpy as np

from shelfcast.models.bundles import iter_slices
from shelfcast.models.growing import Block
from shelfcast.models.routing import Router
from shelfcast.models.trees import Booster, Ensemble


def squared_errors(ensemble: Ensemble, block: Block) -> dict[str, np.ndarray]:
    """Return the sum of squared errors per output after each tree, for a bundled block."""
    return {
        name: _error_sums_by_tree(booster, block)
        for name, booster in ensemble.boosters.items()
    }


def _error_sums_by_tree(booster: Booster, block: Block) -> np.ndarray:
    router = Router(block.columns, booster.trees)
    label = block.label.astype(float)
    scores = np.full(len(label), booster.start)
    sse = np.zeros(len(booster.trees))
    for i, tree in enumerate(booster.trees):
        leaf_ids = router.nodes(tree)
        leaf_values = np.array(tree.values, np.float32).astype(float)
        for rows in iter_slices(len(label)):
            scores[rows] += leaf_values.take(leaf_ids[rows], mode="wrap")
            sse[i] += np.square(
                booster.settings.loss.predict(scores[rows]) - label[rows]
            ).sum()
    return sse
