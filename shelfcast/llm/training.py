"""Shared classifier utilities: bounded stratified sampling of texts and logistic calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.llm.kernels import whole_text
from shelfcast.schema import SEED
from shelfcast.sources.scratch import materialize

MAX_LABELS = 4096
HASH_RANGE = 2**53
# On average, the pre-filter keeps this multiple of the target rows before the exact limit applies.
OVERSAMPLING_FACTOR = 1.25
CALIBRATION_INTERVAL = 4
NEWTON_STEPS = 100


class LabelledSample(NamedTuple):
    """Materialized rows of ``label, rank, text, calibrates``, and label counts before sampling.

    ``rank`` numbers each label's rows from 1 in random order. ``calibrates`` flags every fourth row
    for the calibration set.
    """

    rows: DataFrame
    label_counts: dict


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    *,
    key: str,
    text: str,
    label: str,
) -> LabelledSample:
    """Sample the full texts of at most ``rows_per_label`` documents per label.

    Keys are sampled by hash, so the result is independent of input order and partitioning. Only the
    sampled keys are broadcast, and only their texts are shuffled. Keys and texts are deduplicated
    so that duplicates cannot dominate a model. Rows missing a key, label or text are excluded.
    """
    labelled_df = labels.select(
        as_column(key).alias("key"), as_column(label).alias("label")
    ).dropna()
    counts_df = materialize(labelled_df.groupBy("label").count())
    label_counts = dict(counts_df.limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"{label} has over {MAX_LABELS} values, so it does not name classes"
        )

    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(SEED), "key"), F.lit(HASH_RANGE)) / HASH_RANGE
    )
    sampled_keys_df = (
        labelled_df.join(F.broadcast(counts_df), "label")
        .filter(hash_fraction * F.col("count") < OVERSAMPLING_FACTOR * rows_per_label)
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("label").orderBy(hash_fraction, "key")
            ),
        )
        .filter(F.col("rank") <= rows_per_label)
    )
    sample_df = (
        docs.select(as_column(key).alias("key"), as_column(text).alias("text"))
        .join(F.broadcast(sampled_keys_df), "key")
        .groupBy("label", "rank")
        .agg(F.max(whole_text("text")).alias("text"))
        .filter(F.col("text") != "")
        .groupBy("label", "text")
        .agg(F.min("rank").alias("rank"))
        .withColumn("calibrates", F.col("rank") % CALIBRATION_INTERVAL == 0)
    )
    return LabelledSample(materialize(sample_df), label_counts)


def population_weights(labels: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Return row weights with mean 1 that restore each label index's pre-sampling proportion."""
    weights = label_counts[labels] / np.bincount(labels)[labels]
    return weights * len(labels) / max(weights.sum(), 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a weighted logistic regression with L2 regularization towards ``prior``.

    ``pull`` is the regularization strength. Empty input returns ``prior``.
    """

    def compute_loss(beta: np.ndarray) -> float:
        logits = features @ beta
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull * np.sum((beta - prior) ** 2) / 2

    beta = np.asarray(prior, float)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ beta)
        gradient = features.T @ (weights * (probs - targets)) + pull * (beta - prior)
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(beta)), gradient)
        while compute_loss(beta - step) > compute_loss(beta):
            step /= 2
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    return beta
