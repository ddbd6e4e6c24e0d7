"""Tests for routing synthetic rows through deep trees."""

import numpy as np
import pytest

from shelfcast.models.bundles import Bundle
from shelfcast.models.routing import Router
from shelfcast.models.trees import Split, Tree
from tests.support import measure_peak_bytes

N_ROWS = 200_003
BINS = np.random.default_rng(6).integers(0, 8, (6, N_ROWS), np.uint8)
BUNDLES = [Bundle.of(*column) for column in enumerate(BINS)]
FULL_TREE = Tree(
    [[Split(k, depth, 2 + k % 3, 1.0) for k in range(2**depth)] for depth in range(6)]
)


def test_routing_has_bounded_peak_memory():
    router = Router(BUNDLES, [FULL_TREE])
    assert np.array_equal(router.nodes(FULL_TREE), FULL_TREE.leaves(BINS))
    assert measure_peak_bytes(lambda: router.nodes(FULL_TREE)) < 4 * N_ROWS


@pytest.mark.parametrize("bare", range(6))
def test_routing_handles_level_without_splits(bare):
    tree = Tree(
        [[] if depth == bare else level for depth, level in enumerate(FULL_TREE.levels)]
    )
    assert np.array_equal(Router(BUNDLES, [tree]).nodes(tree), tree.leaves(BINS))
