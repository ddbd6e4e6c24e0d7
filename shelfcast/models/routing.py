"""Route bundled rows to their nodes in many trees, using bitmaps with one bit per row.

Trees reuse the same few cuts, so each distinct cut is evaluated once into a bitmap of the rows
that go right. A node's rows are then an intersection of these bitmaps.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from shelfcast.models.bundles import Bundle, iter_slices
from shelfcast.models.trees import Tree

# (feature index, last bin that goes left)
Cut = tuple[int, int]

CUTS_PER_LOOKUP = 32
# Big-endian packing would first reverse each group of eight rows.
BIT_ORDER = "little"


class Router:
    """Routes one block's rows using a precomputed bitmap for each cut in the given trees."""

    def __init__(self, bundles: Sequence[Bundle], trees: Iterable[Tree]) -> None:
        splits = (split for tree in trees for level in tree.levels for split in level)
        cuts = {(split.feature, split.last_left) for split in splits}
        self._goes_right = dict(
            pair for bundle in bundles for pair in _bitmaps(bundle, cuts)
        )
        self._n_rows = len(bundles[0].codes)
        self._all_rows = _to_bitmap(np.ones(self._n_rows, bool))

    def nodes(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf index in one of the router's trees, like :meth:`Tree.leaves`."""
        node = np.zeros(self._n_rows, np.uint8)
        for right_bitmap in self._turns(tree):
            node += node
            node += np.unpackbits(right_bitmap, count=self._n_rows, bitorder=BIT_ORDER)
        return node

    def _turns(self, tree: Tree) -> list[np.ndarray]:
        """Return a bitmap of the rows that go right at each level.

        Depth-first traversal keeps only one path's nodes in memory.
        """
        splits = [{split.node: split for split in level} for level in tree.levels]
        right_bitmaps = [np.zeros_like(self._all_rows) for _ in splits]
        stack = [(0, 0, self._all_rows.copy())] if splits else []
        while stack:
            depth, node, rows = stack.pop()
            has_next_level = depth + 1 < len(splits)
            if split := splits[depth].get(node):
                right_rows = rows & self._goes_right[split.feature, split.last_left]
                right_bitmaps[depth] |= right_rows
                if has_next_level:
                    rows ^= right_rows
                    stack.append((depth + 1, 2 * node + 1, right_rows))
            if has_next_level:
                stack.append((depth + 1, 2 * node, rows))
        return right_bitmaps


def find_nodes(bundles: Sequence[Bundle], trees: Sequence[Tree]) -> list[np.ndarray]:
    """Return the rows' leaf indices for each of a small number of trees."""
    return list(map(Router(bundles, trees).nodes, trees))


def _bitmaps(bundle: Bundle, cuts: set[Cut]) -> Iterator[tuple[Cut, np.ndarray]]:
    """Yield each cut on the bundle's features with a bitmap of the rows that go right."""
    bins = dict(zip(bundle.features, bundle.bins))
    lookup_cuts = []
    for feature, last_left in cuts:
        if feature in bins:
            right_mask = bins[feature] > last_left
            n_left = bundle.n_codes - int(np.count_nonzero(right_mask))
            if right_mask[n_left:].all():
                yield (feature, last_left), _to_bitmap(bundle.codes >= n_left)
            else:
                lookup_cuts.append(((feature, last_left), right_mask))
    for start in range(0, len(lookup_cuts), CUTS_PER_LOOKUP):
        batch_cuts, masks = zip(*lookup_cuts[start : start + CUTS_PER_LOOKUP])
        yield from zip(batch_cuts, _lookup_bitmaps(masks, bundle.codes))


def _lookup_bitmaps(
    masks: Sequence[np.ndarray], codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Convert boolean masks indexed by code into row bitmaps, using a single lookup per row."""
    dtype = np.min_scalar_type(2 ** len(masks) - 1)
    table = sum(mask.astype(dtype) << bit for bit, mask in enumerate(masks))
    byte_planes = np.empty((math.ceil(len(masks) / 8), len(codes)), np.uint8)
    for rows in iter_slices(len(codes)):
        words = table.take(codes[rows], mode="wrap")
        for k, plane in enumerate(byte_planes):
            plane[rows] = words >> 8 * k if k else words
    return (
        _to_bitmap(byte_planes[bit // 8] & (1 << bit % 8)) for bit in range(len(masks))
    )


def _to_bitmap(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, bitorder=BIT_ORDER)
