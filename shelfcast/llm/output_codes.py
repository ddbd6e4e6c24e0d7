"""Error-correcting output codes: build and decode class codewords of +1 and -1.

Codes follow Dietterich and Bakiri (1995) and Allwein, Schapire and Singer (2000); decoding follows
Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes"
(2010).
"""

import math

import numpy as np

from shelfcast.schema import SEED

MAX_EXHAUSTIVE_CLASSES = 5
RANDOM_CODE_TRIALS = 100


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a code matrix with one row per class.

    Small class counts use an exhaustive code, with one bit per binary split. Larger ones sample
    random codes of ``10 log2(n)`` balanced bits and keep the one with the largest minimum distance.
    """
    if n_classes <= MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(n_classes - 1, 0))
        return 2 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], (n_classes, 1)).repeat(
        math.ceil(10 * math.log2(n_classes)), axis=1
    )
    rng = np.random.default_rng(SEED)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)
    )
    return max(candidates, key=least_distance)


def least_distance(code: np.ndarray) -> int:
    """Return the code's minimum Hamming distance; fewer than half as many errors are corrected."""
    distances = (code.shape[1] - code.astype(float) @ code.T) / 2
    return int(distances[np.triu_indices(len(code), 1)].min())


def bit_reliability(
    code: np.ndarray, logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each bit's smoothed accuracy on each class, normalised to sum to 1 per class."""
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, labels, logits * code[labels] > 0)
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def decode(code: np.ndarray, reliability: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return class probabilities for each row, with the nearest codeword scoring highest.

    The distance to a codeword is the logistic loss of each bit's logit, weighted by that bit's
    reliability for the class. The bits that separate two classes carry redundant evidence, so
    distances are scaled to avoid counting it more than once.
    """
    distances = np.logaddexp(0, -logits) @ (reliability * (code > 0)).T
    distances += np.logaddexp(0, logits) @ (reliability * (code < 0)).T
    shifted_distances = distances - distances.min(axis=1, keepdims=True)
    odds = np.exp(-shifted_distances * code.shape[1] / least_distance(code))
    return odds / odds.sum(axis=1, keepdims=True)
