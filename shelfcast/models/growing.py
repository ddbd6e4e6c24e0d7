"""Histogram gradient boosting that needs one pass over the rows per tree.

Growing a tree level by level takes a pass per level, and on a cluster every pass is a job. Here
several trees grow at once, each one level behind the one before it. A pass adds a level to all of
them and sets the leaf values of the oldest. Upper splits are thus chosen from gradients that are a
few trees old, which matters little at small learning rates, while leaf values always come from the
exact current residuals.

Rows stay in blocks on the executors. Their statistics have a size that depends on the tree depth
and the number of bins, not on the number of rows. Splits and leaf values are decided wherever those
are summed, and :func:`boost` sees only the decisions.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np

from shelfcast.models.binning import CodedColumn, ValueCounts, bin_counts
from shelfcast.models.bundles import Bundle, iter_slices, to_bundles
from shelfcast.models.packing import PackedArray, narrowed
from shelfcast.models.routing import Router, find_nodes
from shelfcast.models.tallies import RowStats, concat_stats, sum_by_code
from shelfcast.models.trees import Booster, Ensemble, Settings, Split, Tree

MIN_GAIN = 1e-9


class Block(NamedTuple):
    """Some rows of one group. ``columns`` holds the features: values first, bundles later."""

    group: Hashable
    columns: list[CodedColumn] | list[Bundle]
    label: np.ndarray
    scores: dict[str, np.ndarray]

    def __reduce__(self) -> tuple:
        scores = {name: PackedArray(score) for name, score in self.scores.items()}
        return Block, (self.group, self.columns, self.label, scores)


class Blocks(Protocol):
    """All training rows, wherever they are kept."""

    # How many finished trees are worth re-applying in each pass before the scores are rewritten.
    update_every: int

    def update(self, change: Callable[[Block], Block]) -> None:
        """Replace every block."""

    def total(
        self, measure: Callable[[Block], dict], add: Callable, decide: Callable
    ) -> dict:
        """Measure every block, add up the results key by key, and decide on each key and sum."""


class PassRequest(NamedTuple):
    """What a pass needs to know of one booster.

    ``unapplied`` trees are finished but not yet in the blocks' scores, the ``shaped`` one awaits
    its leaf values, and the ``growing`` ones their next level. That level may split on the
    ``offered`` features, which come with their numbers of bins.
    """

    settings: Settings
    unapplied: list[Tree]
    shaped: Tree | None
    growing: list[Tree]
    offered: dict[int, int]

    @property
    def trees(self) -> list[Tree]:
        """All the trees that rows are sent through."""
        return [*self.unapplied, *filter(None, [self.shaped]), *self.growing]


class BoosterState:
    """One booster in the making."""

    def __init__(self, booster: Booster, n_bins: list[int]) -> None:
        self.booster = booster
        self.settings = booster.settings
        self.n_bins = n_bins
        self.random = np.random.default_rng(self.settings.seed)
        self.request = PassRequest(
            self.settings, [], None, [Tree()], self._draw_features()
        )

    def advance(
        self, leaf_values: list[float] | None, levels: list[list[Split]] | None
    ) -> None:
        """Use one pass's decisions: finish the oldest tree, deepen the others and begin one."""
        settings, unapplied, shaped, growing, _ = self.request
        if shaped:
            self.booster.trees.append(Tree(shaped.levels, leaf_values))
            unapplied = [*unapplied, self.booster.trees[-1]]
        if growing:
            growing = [
                Tree([*tree.levels, level]) for tree, level in zip(growing, levels)
            ]
        if len(self.booster.trees) + len(growing) < self.settings.n_trees:
            growing.append(Tree())
        is_deep_enough = growing and len(growing[0].levels) == self.settings.depth
        shaped = growing.pop(0) if is_deep_enough else None
        self.request = PassRequest(
            settings, unapplied, shaped, growing, self._draw_features()
        )

    def _draw_features(self) -> dict[int, int]:
        count = math.ceil(self.settings.feature_share * len(self.n_bins))
        drawn = self.random.permutation(len(self.n_bins))[:count]
        return {feature: self.n_bins[feature] for feature in sorted(drawn.tolist())}


def fit_boosters(
    blocks: Blocks, outputs: Mapping[str, Settings]
) -> dict[Hashable, Ensemble]:
    """Fit one booster per output to each group of blocks, all in the same passes."""
    ensembles = blocks.total(_count_values, _merge_counts, partial(_begin, outputs))
    blocks.update(
        partial(
            _bin_block,
            {
                g: _get_edges_and_base_scores(ensemble)
                for g, ensemble in ensembles.items()
            },
        )
    )
    growths = {
        (group, name): BoosterState(booster, bin_counts(ensemble.edges))
        for group, ensemble in ensembles.items()
        for name, booster in ensemble.boosters.items()
    }
    n_passes = max(settings.n_trees + settings.depth for settings in outputs.values())
    for pass_no in range(1, n_passes + 1):
        if pass_no % blocks.update_every == 0:
            blocks.update(partial(_apply_trees, _serialize_requests(growths)))
            for growth in growths.values():
                growth.request = growth.request._replace(unapplied=[])
        requests = _serialize_requests(growths)
        decided = blocks.total(
            partial(_compute_block_stats, requests),
            np.add,
            partial(_compute_tree_updates, requests),
        )
        for key, growth in growths.items():
            growth.advance(
                decided.get((*key, "leaves")), decided.get((*key, "histograms"))
            )
    return ensembles


def _serialize_requests(growths: Mapping[tuple, BoosterState]) -> dict[tuple, bytes]:
    """Each request packed by itself, since a task needs those of a few groups out of many."""
    return {key: pickle.dumps(growth.request) for key, growth in growths.items()}


def _count_values(block: Block) -> dict[Hashable, list[ValueCounts]]:
    return {
        block.group: [
            *map(CodedColumn.counts, block.columns),
            ValueCounts.of(block.label),
        ]
    }


def _merge_counts(
    ours: list[ValueCounts], theirs: list[ValueCounts]
) -> list[ValueCounts]:
    return list(map(ValueCounts.merge, ours, theirs))


def _begin(
    outputs: Mapping[str, Settings], _group, counts: list[ValueCounts]
) -> Ensemble:
    *features, label = counts
    boosters = {name: Booster(s, s.loss.start(*label)) for name, s in outputs.items()}
    return Ensemble([feature.edges() for feature in features], boosters)


def _get_edges_and_base_scores(ensemble: Ensemble) -> tuple[list, dict[str, float]]:
    return ensemble.edges, {
        name: booster.start for name, booster in ensemble.boosters.items()
    }


def _bin_block(starts: Mapping[Hashable, tuple], block: Block) -> Block:
    edges, start_scores = starts[block.group]
    scores = {
        name: np.full_like(block.label, start) for name, start in start_scores.items()
    }
    bundles = to_bundles(map(CodedColumn.bins, block.columns, edges))
    return block._replace(columns=bundles, label=narrowed(block.label), scores=scores)


def _apply_trees(requests: Mapping[tuple, bytes], block: Block) -> Block:
    def updated(name: str) -> np.ndarray:
        trees = pickle.loads(requests[block.group, name]).unapplied
        parts = _scores(block.scores[name], trees, find_nodes(block.columns, trees))
        return np.concatenate([part for _, part in parts])

    return block._replace(scores={name: updated(name) for name in block.scores})


def _scores(
    stored: np.ndarray, trees: list[Tree], leaves: list[np.ndarray]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Each slice of the rows, with its scores after adding the rows' ``leaves`` of the trees."""
    values = [np.array(tree.values, np.float32) for tree in trees]
    for rows in iter_slices(len(stored)):
        added = (own.take(leaf[rows], mode="wrap") for own, leaf in zip(values, leaves))
        yield rows, sum(added, stored[rows])


def _compute_block_stats(
    requests: Mapping[tuple, bytes], block: Block
) -> dict[tuple, np.ndarray]:
    sums = {}
    own = {name: pickle.loads(requests[block.group, name]) for name in block.scores}
    router = Router(
        block.columns, (tree for request in own.values() for tree in request.trees)
    )
    for name, (settings, unapplied, shaped, growing, offered) in own.items():
        scores = _scores(
            block.scores[name], unapplied, list(map(router.nodes, unapplied))
        )
        parts = (
            settings.loss.tallies(block.label[rows], score) for rows, score in scores
        )
        split_parts, leaf_parts = zip(*parts)
        for_splits = concat_stats(split_parts)
        for_leaves = (
            for_splits if leaf_parts[0] is split_parts[0] else concat_stats(leaf_parts)
        )
        if shaped:
            sums[block.group, name, "leaves"] = _sum_by_leaf(
                for_leaves, shaped, router.nodes(shaped)
            )
        if growing:
            slot, members = _encode_node_combinations(
                growing, list(map(router.nodes, growing))
            )
            histograms = _build_histograms(
                for_splits, slot, members, block.columns, offered
            )
            sums[block.group, name, "histograms"] = histograms
    return sums


def _compute_tree_updates(
    requests: Mapping[tuple, bytes], key: tuple, sums: np.ndarray
) -> list:
    """The shaped tree's leaf values, or each growing tree's next level."""
    group, name, kind = key
    request = pickle.loads(requests[group, name])
    if kind == "leaves":
        return (
            request.settings.learning_rate * request.settings.loss.leaf_values(sums)
        ).tolist()
    *parts, _ = np.split(sums, np.cumsum([tree.n_leaves for tree in request.growing]))
    return [_find_best_splits(request, histograms) for histograms in parts]


def _find_best_splits(request: PassRequest, histograms: np.ndarray) -> list[Split]:
    loss, (features, sizes) = request.settings.loss, zip(*request.offered.items())
    place = np.repeat(np.arange(len(sizes)), sizes)
    whole = histograms[:, : sizes[0]].sum(axis=1, keepdims=True)
    # Every feature's bins add up to the whole node, so one running sum serves them all.
    left = histograms.cumsum(axis=1) - place[:, None] * whole
    right = whole - left
    sturdy = (
        np.minimum(loss.weight(left), loss.weight(right))
        >= request.settings.min_leaf_weight
    )
    gains = (loss.merit(left) + loss.merit(right) - loss.merit(whole)) * sturdy
    return [
        Split(
            node,
            features[place[at]],
            at - sum(sizes[: place[at]]),
            float(gains[node, at]),
        )
        for node, at in enumerate(gains.argmax(axis=1).tolist())
        if gains[node, at] > MIN_GAIN
    ]


def _sum_by_leaf(tally: RowStats, tree: Tree, leaves: np.ndarray) -> np.ndarray:
    as_codes = Bundle([], np.empty((0, tree.n_leaves), np.uint8), leaves)
    return tally.by_code(np.zeros_like(leaves), 1, [as_codes])[0][0].astype(float)


def _encode_node_combinations(
    trees: list[Tree], row_nodes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's combination of nodes, and a matrix of the combinations that each node is in.

    Successive trees are much alike, so rows fall into few combinations.
    """
    combination, shape = row_nodes[0].astype(np.uint16), [
        tree.n_leaves for tree in trees
    ]
    for size, node in zip(shape[1:], row_nodes[1:]):
        combination *= size
        combination += node
    occurs = np.zeros(math.prod(shape), bool)
    for rows in iter_slices(len(combination)):
        occurs[combination[rows].astype(np.intp)] = True
    nodes = np.unravel_index(np.flatnonzero(occurs), shape)
    members = np.vstack([np.eye(size)[:, node] for size, node in zip(shape, nodes)])
    slots = (occurs.cumsum() - 1).astype(np.min_scalar_type(members.shape[1]))
    parts = [
        slots.take(combination[rows], mode="wrap")
        for rows in iter_slices(len(combination))
    ]
    return np.concatenate(parts), members


def _build_histograms(
    tally: RowStats,
    slot: np.ndarray,
    members: np.ndarray,
    bundles: list[Bundle],
    offered: Mapping[int, int],
) -> np.ndarray:
    """Statistics by lowest node of each tree, and by the bins of one offered feature after another.

    Rows are tallied once per bundle, by combination and code. Those are summed to nodes and bins.
    """
    bundles, by_bin = [
        bundle for bundle in bundles if offered.keys() & bundle.features
    ], {}
    for bundle, sums in zip(
        bundles, sum_by_code(tally, slot, members.shape[1], bundles)
    ):
        by_node = tally.by_node(members, sums)
        for feature, bins in zip(bundle.features, bundle.bins):
            if size := offered.get(feature):
                by_bin[feature] = _sum_by_bin(by_node, bins, size)
    return np.moveaxis(
        np.concatenate([by_bin[feature] for feature in offered], axis=2), 0, 2
    )


def _sum_by_bin(by_code: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Sum the last axis over the codes that have the same bin."""
    order = np.argsort(bins, kind="stable")
    lengths = np.bincount(bins, minlength=n_bins)
    occurs = lengths > 0
    sums = np.zeros((*by_code.shape[:-1], n_bins))
    in_order = by_code.take(order, axis=-1, mode="wrap")
    sums[..., occurs] = np.add.reduceat(
        in_order, (lengths.cumsum() - lengths)[occurs], axis=-1
    )
    return sums
