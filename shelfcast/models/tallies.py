"""Aggregate per-row statistics into histograms by slot and code, such as node and feature bin."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.models.bundles import SLICE_ROWS, Bundle, iter_slices

# float32 counts are exact up to this limit and halve the histograms, which should stay in cache.
MAX_SHORT_COUNT = 2**24
# Filtering out the dominant code is worthwhile once it covers this fraction of the rows.
USUAL_SHARE = 0.8
PROBE_STEP = 509


class Counts(NamedTuple):
    """Per-row statistics where each row increments the count for its ``kind``."""

    kind: np.ndarray
    n_kinds: int

    def by_code(
        self, slot: np.ndarray, n_slots: int, bundles: Sequence[Bundle]
    ) -> list:
        """Return one histogram of counts per bundle, indexed by slot, code and kind."""
        n_keys, histograms = n_slots * self.n_kinds, []
        key = _encode_pairs(slot, n_slots, self.kind, self.n_kinds)
        ones = np.ones(SLICE_ROWS, np.float32 if len(key) <= MAX_SHORT_COUNT else float)
        for bundle in bundles:
            counts = np.zeros(n_keys * bundle.n_codes, ones.dtype)
            for rows in iter_slices(len(key)):
                flat_index = _encode_pairs(
                    key[rows], n_keys, bundle.codes[rows], bundle.n_codes
                )
                np.add.at(counts, flat_index.astype(np.intp), ones[: len(flat_index)])
            histograms.append(counts.reshape(n_slots, self.n_kinds, -1).swapaxes(1, 2))
        return histograms

    @staticmethod
    def by_node(membership: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum a :meth:`by_code` histogram over each node's slots, with axes (kind, node, code)."""
        return membership.astype(counts.dtype) @ counts.transpose(2, 0, 1)


class Sums(NamedTuple):
    """Per-row gradients and Hessians, packed as complex numbers to sum both in one operation."""

    pairs: np.ndarray

    @classmethod
    def of(cls, gradient: np.ndarray, hessian: np.ndarray) -> "Sums":
        """Pack each row's gradient and Hessian into one complex number."""
        pairs = np.empty(len(gradient), np.result_type(gradient, hessian, np.complex64))
        pairs.real, pairs.imag = gradient, hessian
        return cls(pairs)

    def by_code(
        self, slot: np.ndarray, n_slots: int, bundles: Sequence[Bundle]
    ) -> list:
        """Return each bundle's gradient and Hessian sums, indexed by slot and code."""
        histograms = [np.zeros(n_slots * bundle.n_codes, complex) for bundle in bundles]
        for rows in iter_slices(len(slot)):
            pairs = self.pairs[rows].astype(complex)
            for bundle, sums in zip(bundles, histograms):
                flat_index = _encode_pairs(
                    slot[rows], n_slots, bundle.codes[rows], bundle.n_codes
                )
                np.add.at(sums, flat_index.astype(np.intp), pairs)
        return [sums.view(float).reshape(n_slots, -1, 2) for sums in histograms]

    @staticmethod
    def by_node(membership: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Sum a :meth:`by_code` histogram over each node's slots, with axes (stat, node, code)."""
        node_sums = membership @ sums.reshape(len(sums), -1)
        return node_sums.reshape(len(membership), -1, 2).transpose(2, 0, 1).copy()


RowStats = Counts | Sums


def concat_stats(parts: Iterable[RowStats]) -> RowStats:
    """Concatenate the per-row statistics of all parts."""
    first, *_ = parts = list(parts)
    return type(first)(np.concatenate([part[0] for part in parts]), *first[1:])


def sum_by_code(
    stats: RowStats, slot: np.ndarray, n_slots: int, bundles: Sequence[Bundle]
) -> list:
    """Aggregate per-row statistics into one histogram per bundle, indexed by slot and code.

    When one code dominates, as for an unchanged price, only the other rows are aggregated. The
    dominant code is derived by subtracting them from each slot's total, which is exact because
    the statistics are integers.
    """
    modes = [None, *(_estimate_dominant_code(bundle.codes) for bundle in bundles[1:])]
    hists = stats.by_code(
        slot, n_slots, [b for b, code in zip(bundles, modes) if code is None]
    )
    totals = np.einsum("sck->sk", min(hists, key=np.size), dtype=float)
    for index, (bundle, code) in enumerate(zip(bundles, modes)):
        if code is not None:
            rows = np.flatnonzero(bundle.codes != code)
            sparse_stats = type(stats)(stats[0][rows], *stats[1:])
            sparse_bundle = bundle._replace(codes=bundle.codes[rows])
            hist = sparse_stats.by_code(slot[rows], n_slots, [sparse_bundle])[0].astype(
                float
            )
            hist[:, code] = totals - np.einsum("sck->sk", hist)
            hists.insert(index, hist)
    return hists


def _estimate_dominant_code(codes: np.ndarray) -> int | None:
    """Estimate the dominant code, if any, from a sample. A wrong estimate only affects speed."""
    counts = np.bincount(codes[::PROBE_STEP])
    return int(counts.argmax()) if counts.max() >= USUAL_SHARE * counts.sum() else None


def _encode_pairs(
    major: np.ndarray, n_major: int, minor: np.ndarray, n_minor: int
) -> np.ndarray:
    """Encode each (major, minor) pair as a flat index, using the smallest dtype that fits."""
    pairs = major.astype(np.min_scalar_type(n_major * n_minor))
    pairs *= n_minor
    pairs += minor
    return pairs
