"""Feature bundling: store and aggregate correlated binned features as a single column.

Within a block, related features (e.g. calendar features) have few distinct combinations. These are
dictionary-encoded as one code per row, so a single pass aggregates all the features in a bundle.
Bundling is lossless: features with too many combinations are kept separate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.models.packing import PackedArray

# Below this many rows per combination, aggregating combinations costs more than bundling saves.
ROWS_PER_CODE = 320
# Tables with more codes do not fit in the CPU cache, regardless of the row count.
MAX_CODES = 512
SLICE_ROWS = 16_000
TRIAL_STEP = 37


class Bundle(NamedTuple):
    """Dictionary-encoded features. ``codes`` maps each row to a column of ``bins``.

    ``bins`` has shape ``(n_features, n_codes)``.
    """

    features: list[int]
    bins: np.ndarray
    codes: np.ndarray

    def __reduce__(self) -> tuple:
        return Bundle, (self.features, self.bins, PackedArray(self.codes))

    @classmethod
    def of(cls, feature: int, column: np.ndarray) -> "Bundle":
        """Create a bundle from a single binned feature."""
        bins = np.arange(int(column.max(initial=0)) + 1, dtype=np.uint8)
        return cls([feature], bins[None], column)

    @property
    def n_codes(self) -> int:
        """The number of bin combinations."""
        return self.bins.shape[1]

    def joined(self, other: "Bundle", max_codes: int) -> "Bundle | None":
        """Merge two bundles, or return ``None`` if that would exceed ``max_codes`` combinations."""
        # A sample is usually enough to detect too many combinations; otherwise check all rows.
        sample = (
            self.codes[::TRIAL_STEP].astype(np.intp) * other.n_codes
            + other.codes[::TRIAL_STEP]
        )
        if np.count_nonzero(np.bincount(sample)) > max_codes:
            return None
        pairs = self.codes.astype(np.intp) * other.n_codes + other.codes
        present = np.bincount(pairs) > 0
        left_codes, right_codes = np.divmod(np.flatnonzero(present), other.n_codes)
        if len(left_codes) > max_codes:
            return None
        codes = (
            (present.cumsum() - 1)
            .astype(np.min_scalar_type(len(left_codes) - 1))
            .take(pairs)
        )
        bins = np.vstack([self.bins[:, left_codes], other.bins[:, right_codes]])
        return Bundle(self.features + other.features, bins, codes)


def to_bundles(columns: Iterable[np.ndarray]) -> list[Bundle]:
    """Greedily add each feature to the bundle that grows least, or to a new one if none fits."""
    bundles: list[Bundle] = []
    for feature, column in enumerate(columns):
        singleton = Bundle.of(feature, column)
        candidates = {}
        for index, bundle in reversed(list(enumerate(bundles))):
            if merged := bundle.joined(
                singleton, min(len(column) // ROWS_PER_CODE, MAX_CODES)
            ):
                candidates[merged.n_codes - bundle.n_codes] = index, merged
            if 0 in candidates:
                break
        if candidates:
            index, merged = candidates[min(candidates)]
            bundles[index] = merged
        else:
            bundles.append(singleton)
    return bundles


def iter_slices(n_rows: int, size: int = SLICE_ROWS) -> Iterator[slice]:
    """Yield row slices small enough for their arrays to fit in the CPU cache."""
    return (slice(start, start + size) for start in range(0, n_rows, size))
