"""A balanced kd-tree for low-dimensional points."""

from collections.abc import Iterator

import numpy as np

# Well above the relative rounding error of a matrix product, even with a million dimensions.
DOT_PRODUCT_TOLERANCE = 1e-9

Visit = tuple[slice, np.ndarray]


class KdTree:
    """A kd-tree with median splits on the highest-variance axis. Root node 1 has children 2 and 3.

    ``order`` holds the point indices grouped by leaf. The leaf bounding boxes cover the whole
    space, so the tree can also assign unseen points to leaves.
    """

    def __init__(self, points: np.ndarray, n_leaves: int):
        """Build ``n_leaves`` leaves, rounded up to a power of two and capped so none is empty."""
        self.depth = min(
            (n_leaves - 1).bit_length(), max(len(points), 1).bit_length() - 1
        )
        self.n_leaves = 2**self.depth
        self.order = np.arange(len(points))
        self._axis, self._cut = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        self._low = np.full((2 * self.n_leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        self._spans = [slice(0), slice(0, len(points))]
        for node in range(1, self.n_leaves):
            span = self._spans[node]
            children = slice(2 * node, 2 * node + 2)
            indices = self.order[span]
            half = (span.stop - span.start) // 2
            axis = self._axis[node] = points[indices].var(axis=0).argmax()
            indices[:] = indices[points[indices, axis].argpartition(half)]
            self._low[children], self._high[children] = (
                self._low[node],
                self._high[node],
            )
            self._cut[node] = points[indices[half], axis]
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = self._cut[node]
            middle = span.start + half
            self._spans += [slice(span.start, middle), slice(middle, span.stop)]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axis[nodes]] >= self._cut[nodes])
        return nodes - self.n_leaves

    def leaves_within(self, point: np.ndarray, sq_radius: float) -> np.ndarray:
        """Return the leaves whose bounding boxes are within a squared radius of the point."""
        nodes = np.array([1])
        for _ in range(self.depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[self._gaps(nodes, point) <= sq_radius]
        return nodes - self.n_leaves

    def nearest_first(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[Visit]:
        """Yield leaves as slices of ``order``, each with the indices of the points that search it.

        Each query point searches its nearest leaf, then the next two, the next four and so on,
        pruning leaves beyond its squared radius. The caller may shrink ``sq_radii`` between yields.
        """
        sq_dists = self._gaps(slice(self.n_leaves, None), points[:, None]).T
        ranks = sq_dists.argsort(axis=0, kind="stable").argsort(axis=0) + 1
        for step in range(self.depth + 1):
            pending = (ranks >> step == 1) & (sq_dists <= sq_radii)
            for leaf in np.flatnonzero(pending.any(axis=1)):
                if len(
                    query_ids := np.flatnonzero(
                        pending[leaf] & (sq_dists[leaf] <= sq_radii)
                    )
                ):
                    yield self._spans[self.n_leaves + leaf], query_ids

    def _gaps(self, nodes: np.ndarray | slice, point: np.ndarray) -> np.ndarray:
        nearest = np.minimum(np.maximum(point, self._low[nodes]), self._high[nodes])
        return squared_distances(nearest, point)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared distances with broadcasting. Equal points give exactly equal results."""
    return np.square(points - others).sum(axis=-1)


def radius_candidate_mask(
    centres: np.ndarray, points: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    """Flag the points that may lie within each centre's squared radius, using one matrix product.

    Rounding can cause false positives but never false negatives.
    """
    sq_norm_sums = np.square(centres).sum(axis=1)[:, None] + np.square(points).sum(
        axis=1
    )
    return ~(
        (1 - DOT_PRODUCT_TOLERANCE) * sq_norm_sums - 2 * centres @ points.T
        > sq_radii[:, None]
    )
