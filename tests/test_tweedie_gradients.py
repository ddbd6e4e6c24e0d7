"""Tests for Tweedie loss gradients on synthetic labels and scores."""

import numpy as np
import pytest

from shelfcast.models.losses import GRADIENT_STEP, Tweedie
from tests.support import measure_peak_bytes

LABEL = np.random.default_rng(7).poisson(2, 50_000).astype(np.uint8)
SCORE = np.linspace(-6, 6, len(LABEL), dtype=np.float32)


@pytest.mark.parametrize("power", [1.2, 1.5])
def test_gradients_match_formula_without_extra_array_copies(power):
    label_term = LABEL * np.exp((1 - power) * SCORE) / GRADIENT_STEP
    mean_term = np.exp((2 - power) * SCORE) / GRADIENT_STEP
    (grad_hess,), _ = Tweedie(power).tallies(LABEL, SCORE)
    assert np.array_equal(grad_hess.real, np.rint(mean_term - label_term))
    assert np.array_equal(
        grad_hess.imag, np.rint((2 - power) * mean_term + (power - 1) * label_term)
    )
    assert measure_peak_bytes(lambda: Tweedie(power).tallies(LABEL, SCORE)) < 24 * len(
        LABEL
    )
