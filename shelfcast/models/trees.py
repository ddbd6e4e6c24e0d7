"""Data structures for fitted boosted-tree models, and scoring of binned rows."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfcast.models.binning import bin_counts, to_bins
from shelfcast.models.bundles import iter_slices
from shelfcast.models.losses import LOSSES, Loss
from shelfcast.schema import SEED

MAX_DEPTH = 6
# Small enough that one bitmask per row and tree fits in the CPU cache.
SCORING_BATCH_ROWS = 512


@dataclass(frozen=True)
class Settings:
    """Booster hyperparameters. ``seed`` controls the ``feature_share`` sampled for each level."""

    loss: Loss
    n_trees: int
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_weight: float = 20.0
    feature_share: float = 0.8
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from 1 to {MAX_DEPTH}; got {self.depth}")
        for name in ("n_trees", "learning_rate", "min_leaf_weight", "feature_share"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive; got {getattr(self, name)}")


class Split(NamedTuple):
    """Sends a node's rows to its right child if their feature bin exceeds ``last_left``."""

    node: int
    feature: int
    last_left: int
    gain: float


@dataclass
class Tree:
    """A decision tree, stored as a list of splits per level.

    Node k's children are 2k and 2k + 1. A node without a split sends all its rows left.
    """

    levels: list[list[Split]] = field(default_factory=list)
    values: list[float] = field(default_factory=list)

    @property
    def n_leaves(self) -> int:
        """The number of leaves at the current depth."""
        return 2 ** len(self.levels)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index at the current depth."""
        node = np.zeros(bins.shape[1], np.uint8)
        for level in self.levels:
            goes_right = np.zeros(len(node), bool)
            for split in level:
                goes_right |= (node == split.node) & (
                    bins[split.feature] > split.last_left
                )
            node += node + goes_right.view(np.uint8)
        return node


@dataclass
class Booster:
    """An additive model consisting of a base score and a sequence of trees."""

    settings: Settings
    start: float
    trees: list[Tree] = field(default_factory=list)


class Scorer:
    """Scores rows against all of a booster's trees at once (QuickScorer; Lucchese et al., 2015).

    A bitmask holds one bit per leaf of a tree. Every split that would send a row right clears the
    leaves of its left subtree, and the row's exit leaf is the lowest set bit. Each row therefore
    needs one lookup per feature, regardless of the number of splits.
    """

    def __init__(self, booster: Booster, n_bins: Sequence[int]) -> None:
        self._booster, trees = booster, booster.trees
        self._all_leaves = 2 ** max(tree.n_leaves for tree in trees) - 1
        self._kind = np.min_scalar_type(self._all_leaves)
        excluded = [np.zeros((size + 1, len(trees)), self._kind) for size in n_bins]
        for index, tree in enumerate(trees):
            for depth, level in enumerate(tree.levels, start=1):
                half = tree.n_leaves >> depth
                for node, feature, last_left, _ in level:
                    excluded[feature][last_left + 1, index] |= (2**half - 1) << (
                        2 * node * half
                    )
        self._remaining = {
            feature: ~np.bitwise_or.accumulate(bin_masks)
            for feature, bin_masks in enumerate(excluded)
            if bin_masks.any()
        }
        self._values = [
            np.array(tree.values, np.float32).astype(float) for tree in trees
        ]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the booster's forecast for each binned row."""
        n_rows = bins.shape[1]
        leaves = np.empty((len(self._values), n_rows), np.uint8)
        for rows in iter_slices(n_rows, SCORING_BATCH_ROWS):
            leaves[:, rows] = self._leaves(bins[:, rows]).T
        score = np.full(n_rows, self._booster.start, float)
        for values, leaf in zip(self._values, leaves):
            score += values.take(leaf, mode="clip")
        return self._booster.settings.loss.predict(score)

    def _leaves(self, bins: np.ndarray) -> np.ndarray:
        leaf_masks = np.full(
            (bins.shape[1], len(self._values)), self._all_leaves, self._kind
        )
        for feature, bin_masks in self._remaining.items():
            leaf_masks &= bin_masks.take(bins[feature], axis=0, mode="clip")
        return np.bitwise_count(~leaf_masks & (leaf_masks - 1))


@dataclass
class Ensemble:
    """Boosters that share bin edges, keyed by prediction column name."""

    edges: list[list[float]]
    boosters: dict[str, Booster]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one forecast column per booster, given a matrix with one column per feature."""
        bins = to_bins(inputs.T, self.edges)
        return np.column_stack([scorer.predict(bins) for scorer in self._scorers])

    @cached_property
    def _scorers(self) -> list[Scorer]:
        return [
            Scorer(booster, bin_counts(self.edges))
            for booster in self.boosters.values()
        ]

    def to_json(self) -> str:
        """Serialize the ensemble to JSON that :meth:`from_json` restores exactly."""
        boosters = {
            name: {
                "loss": type(booster.settings.loss).__name__,
                "settings": asdict(booster.settings),
                "start": booster.start,
                "trees": [(tree.levels, tree.values) for tree in booster.trees],
            }
            for name, booster in self.boosters.items()
        }
        return json.dumps({"edges": self.edges, "boosters": boosters})

    @classmethod
    def from_json(cls, text: str | bytes) -> "Ensemble":
        """Deserialize an ensemble from the output of :meth:`to_json`."""

        def load_booster(entry: dict) -> Booster:
            loss = LOSSES[entry["loss"]](**entry["settings"]["loss"])
            trees = [
                Tree([[Split(*split) for split in level] for level in levels], values)
                for levels, values in entry["trees"]
            ]
            return Booster(
                Settings(**entry["settings"] | {"loss": loss}), entry["start"], trees
            )

        data = json.loads(text)
        return cls(
            data["edges"],
            {name: load_booster(e) for name, e in data["boosters"].items()},
        )
