"""Feature discretization into ordered bins, based on value counts over all training rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.models.packing import PackedArray

MAX_BINS = 64
MISSING_BIN = 0
# Keeps a float32's sign, exponent and top 11 mantissa bits. This preserves integers up to 4096
# and bounds the number of distinct values regardless of row count.
SIGNIFICANT_BITS_MASK = np.uint32(0xFFFFF000)


class ValueCounts(NamedTuple):
    """A column's distinct quantized values in ascending order, with their frequencies."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> "ValueCounts":
        """Compute a column's value counts, excluding missing values."""
        return cls(
            *np.unique(
                _truncate_precision(column[np.isfinite(column)]), return_counts=True
            )
        )

    def merge(self, other: "ValueCounts") -> "ValueCounts":
        """Return the combined value counts of this instance and ``other``."""
        values, inverse = np.unique(
            np.concatenate([self.values, other.values]), return_inverse=True
        )
        counts = np.concatenate([self.counts, other.counts])
        return ValueCounts(values, np.bincount(inverse, counts, len(values)))

    def edges(self) -> list[float]:
        """Compute the bin edges.

        Edges are quantiles weighted by the square roots of the counts. Equal-frequency binning would
        use most bins for zeros and put all the best sellers, whose errors matter most, into one.
        """
        values = self.values.astype(float)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) <= MAX_BINS:
            return midpoints.tolist()
        cum_weights = np.sqrt(self.counts).cumsum()
        cut_indices = np.searchsorted(
            cum_weights, np.linspace(0, cum_weights[-1], MAX_BINS + 1)[1:-1]
        )
        return midpoints[
            np.unique(np.minimum(cut_indices, len(midpoints) - 1))
        ].tolist()


class CodedColumn(NamedTuple):
    """A dictionary-encoded column: distinct quantized ``values`` and each row's index into them."""

    values: np.ndarray
    codes: np.ndarray

    def __reduce__(self) -> tuple:
        return CodedColumn, (self.values, PackedArray(self.codes))

    @classmethod
    def of(cls, column: np.ndarray) -> "CodedColumn":
        """Dictionary-encode a column for binning, typically using one or two bytes per row."""
        encoded = pa.array(
            _truncate_precision(column).view(np.uint32)
        ).dictionary_encode()
        values = encoded.dictionary.to_numpy().view(np.float32).copy()
        return cls(
            values,
            encoded.indices.to_numpy().astype(np.min_scalar_type(len(values) - 1)),
        )

    @classmethod
    def joined(cls, chunks: Sequence["CodedColumn"]) -> "CodedColumn":
        """Concatenate chunks into one column, re-encoding only their dictionaries."""
        values, new_codes = cls.of(np.concatenate([chunk.values for chunk in chunks]))
        code_maps = np.split(
            new_codes, np.cumsum([len(chunk.values) for chunk in chunks])
        )
        return cls(
            values,
            np.concatenate(
                [
                    code_map.take(chunk.codes)
                    for chunk, code_map in zip(chunks, code_maps)
                ]
            ),
        )

    def counts(self) -> ValueCounts:
        """Compute the column's value counts, excluding missing values."""
        is_finite = np.isfinite(self.values)
        values, inverse = np.unique(self.values[is_finite], return_inverse=True)
        return ValueCounts(
            values,
            np.bincount(inverse, np.bincount(self.codes)[is_finite], len(values)),
        )

    def bins(self, boundaries: Sequence[float]) -> np.ndarray:
        """Return each row's bin index."""
        return to_bins(self.values[None], [boundaries])[0].take(self.codes)


def bin_counts(edges: Sequence[Sequence[float]]) -> list[int]:
    """Return the number of bins per feature, including the missing-value bin."""
    return [len(boundaries) + 2 for boundaries in edges]


def to_bins(columns: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Bin a matrix that has one row per feature. Missing values sort below all others."""
    bins = np.empty(columns.shape, np.uint8)
    for binned, column, boundaries in zip(bins, columns, edges, strict=True):
        binned[:] = np.searchsorted(boundaries, _truncate_precision(column)) + 1
        binned[np.isnan(column)] = MISSING_BIN
    return bins


def _truncate_precision(column: np.ndarray) -> np.ndarray:
    return (column.astype(np.float32).view(np.uint32) & SIGNIFICANT_BITS_MASK).view(
        np.float32
    )
