"""Tests for the residual histogram buckets used by quantile models."""

import numpy as np

from shelfcast.models.losses import RESIDUALS, RESIDUAL_MAGNITUDES, Pinball
from tests.support import measure_peak_bytes


def test_residuals_are_rounded_towards_zero():
    below_min_magnitude = np.nextafter(np.float32(RESIDUAL_MAGNITUDES[0]), 0)
    magnitudes = np.float32(
        [
            0,
            1e-30,
            below_min_magnitude,
            RESIDUAL_MAGNITUDES[0],
            1,
            *(1.01 * RESIDUAL_MAGNITUDES),
            1e30,
            np.inf,
        ]
    )
    expected = np.array(
        [
            0,
            0,
            0,
            RESIDUAL_MAGNITUDES[0],
            1,
            *RESIDUAL_MAGNITUDES,
            RESIDUAL_MAGNITUDES[-1],
            RESIDUAL_MAGNITUDES[-1],
        ]
    )
    for sign in (1, -1):
        sign_counts, bucket_counts = Pinball(0.5).tallies(
            sign * magnitudes, np.zeros_like(magnitudes)
        )
        assert np.array_equal(RESIDUALS[bucket_counts.kind], sign * expected)
        assert np.array_equal(sign_counts.kind, 1 + np.sign(sign * expected))


def test_residual_bucketing_has_bounded_peak_memory():
    labels, scores = np.random.default_rng(6).random((2, 50_000), np.float32)
    assert measure_peak_bytes(lambda: Pinball(0.5).tallies(labels, scores)) < 10 * len(
        labels
    )
