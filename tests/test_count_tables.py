"""Tests for the count histograms used by quantile models, on synthetic data."""

import numpy as np
import pytest

from shelfcast.models import tallies
from shelfcast.models.bundles import Bundle
from tests.support import measure_peak_bytes

SHAPE = N_SLOTS, N_CODES, N_KINDS = 150, 1600, 3
SLOT, CODE, KIND = (
    np.random.default_rng(5).integers(0, SHAPE, (200_000, 3), np.uint16).T
)
BUNDLE = Bundle([], np.empty((0, N_CODES), np.uint8), CODE)


def counted() -> np.ndarray:
    return tallies.Counts(KIND, N_KINDS).by_code(SLOT, N_SLOTS, [BUNDLE])[0]


def test_counting_allocates_one_compact_histogram():
    assert measure_peak_bytes(counted) < 6 * np.prod(SHAPE)


@pytest.mark.parametrize(("limit", "kind"), [(2**24, np.float32), (1000, np.float64)])
def test_counts_are_exact_and_dtype_widens_for_large_inputs(limit, kind, monkeypatch):
    monkeypatch.setattr(tallies, "MAX_SHORT_COUNT", limit)
    expected, histogram = np.zeros(SHAPE), counted()
    np.add.at(expected, (SLOT, CODE, KIND), 1)
    assert histogram.dtype == kind and np.array_equal(histogram, expected)
