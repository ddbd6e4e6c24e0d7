"""Tweedie and pinball losses, expressed as additive statistics that tasks can aggregate.

Every statistic is a count or a multiple of a fixed quantization step, so sums are exact and the
model is independent of row order and partitioning.
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.models.tallies import Counts, Sums, RowStats

GRADIENT_STEP = 2.0**-16
MIN_MEAN = 1e-6
LEAF_PENALTY = 1.0

# Residuals are counted in a log-scale histogram: eight buckets per doubling, symmetric around a
# zero bucket.
BUCKETS_PER_DOUBLING = 8
MIN_RESIDUAL = 2.0**-10
RESIDUAL_MAGNITUDES = MIN_RESIDUAL * 2 ** (
    np.arange(32 * BUCKETS_PER_DOUBLING) / BUCKETS_PER_DOUBLING
)
RESIDUALS = np.concatenate([-RESIDUAL_MAGNITUDES[::-1], [0.0], RESIDUAL_MAGNITUDES])
# Clipping bounds: one in the step just below the first bucket, and one inside the last bucket.
MAGNITUDE_BOUNDS = (0.96 * MIN_RESIDUAL, 1.04 * float(RESIDUAL_MAGNITUDES[-1]))


@dataclass(frozen=True)
class Tweedie:
    """Log-link Tweedie loss for the mean of zero-heavy sales. Leaf values are Newton steps."""

    power: float = 1.5

    def __post_init__(self) -> None:
        if not 1 < self.power < 2:
            raise ValueError(
                f"the Tweedie power must lie between 1 and 2; got {self.power}"
            )

    def start(self, labels: np.ndarray, counts: np.ndarray) -> float:
        """Return the constant base score that minimizes the loss."""
        if labels.min() < 0:
            raise ValueError("Tweedie loss needs labels of 0 or more")
        return float(np.log(max(np.average(labels, weights=counts), MIN_MEAN)))

    def tallies(
        self, label: np.ndarray, score: np.ndarray
    ) -> tuple[RowStats, RowStats]:
        """Return quantized gradients and Hessians as both the split and the leaf statistics."""
        terms = np.multiply.outer(
            np.array([1 - self.power, 2 - self.power], score.dtype), score
        )
        observed, expected = np.exp(terms, out=terms)
        observed *= label
        terms *= 1 / GRADIENT_STEP
        gradient = expected - observed
        observed *= self.power - 1
        expected *= 2 - self.power
        hessian = np.add(expected, observed, out=expected)
        sums = Sums.of(np.rint(gradient, out=gradient), np.rint(hessian, out=hessian))
        return sums, sums

    def weight(self, sums: np.ndarray) -> np.ndarray:
        """Return each node's Hessian sum: about 1 per row that sells one unit a day."""
        return sums[..., 1] * GRADIENT_STEP

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction from making each node a leaf."""
        return (sums[..., 0] * GRADIENT_STEP) ** 2 / (self.weight(sums) + LEAF_PENALTY)

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal score update for each leaf."""
        return -sums[:, 0] * GRADIENT_STEP / (self.weight(sums) + LEAF_PENALTY)

    def predict(self, score: np.ndarray) -> np.ndarray:
        """Convert raw scores to forecasts by inverting the log link."""
        return np.exp(score)


@dataclass(frozen=True)
class Pinball:
    """Pinball loss for one sales quantile. Leaf values are residual quantiles (Friedman, 2001)."""

    alpha: float

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(f"a quantile must lie between 0 and 1; got {self.alpha}")

    def start(self, labels: np.ndarray, counts: np.ndarray) -> float:
        """Return the constant base score that minimizes the loss."""
        return float(self._quantile(labels, counts))

    def tallies(
        self, label: np.ndarray, score: np.ndarray
    ) -> tuple[RowStats, RowStats]:
        """Return split statistics (counts of labels below, at and above their score) and leaf
        statistics (a histogram of residuals, rounded towards 0).
        """
        residual = label - score
        sign_code = (residual > -MIN_RESIDUAL).view(np.uint8) + (
            residual >= MIN_RESIDUAL
        )
        magnitude = np.abs(residual, out=residual).clip(*MAGNITUDE_BOUNDS, out=residual)
        magnitude *= 1 / MIN_RESIDUAL
        np.log2(magnitude, out=magnitude)
        magnitude *= BUCKETS_PER_DOUBLING
        bucket = np.floor(magnitude, out=magnitude).astype(np.int16)
        bucket += 1
        bucket *= sign_code.view(np.int8) - 1
        bucket += len(RESIDUAL_MAGNITUDES)
        return Counts(sign_code, 3), Counts(bucket.view(np.uint16), len(RESIDUALS))

    def weight(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's row count."""
        return counts[..., 0] + counts[..., 1] + counts[..., 2]

    def merit(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's gain: its squared subgradient over its regularized row count.

        Rows whose label equals their score penalize an update in either direction. This keeps
        trees from wasting splits on the many series whose quantile is already exactly 0.
        """
        n_rows = self.weight(counts)
        n_below = counts[..., 0]
        target_rank = self.alpha * n_rows
        neg_gradient = target_rank - np.clip(
            target_rank, n_below, n_below + counts[..., 1]
        )
        return neg_gradient**2 / (n_rows + LEAF_PENALTY)

    def leaf_values(self, counts: np.ndarray) -> np.ndarray:
        """Return the optimal score update for each leaf."""
        return np.where(counts.any(axis=1), self._quantile(RESIDUALS, counts), 0.0)

    def predict(self, score: np.ndarray) -> np.ndarray:
        """Return raw scores unchanged as forecasts (identity link)."""
        return score

    def _quantile(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        cum_counts = counts.cumsum(axis=-1)
        return values[(cum_counts >= self.alpha * cum_counts[..., -1:]).argmax(axis=-1)]


Loss = Tweedie | Pinball
LOSSES = {loss.__name__: loss for loss in (Tweedie, Pinball)}
