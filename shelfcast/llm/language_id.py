"""Language identification using error-correcting output codes.

Each language has a codeword. For each bit, a naive Bayes classifier over hashed byte n-grams
separates the languages coded +1 from those coded -1. A text is assigned the language whose codeword
is nearest to the predicted bits under loss-weighted decoding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import output_codes
from shelfcast.llm.kernels import (
    apply_kernel,
    prepare_workers,
    prefix_sums,
    utf8_buffer,
    whole_text,
)
from shelfcast.llm.training import draw_sample, fit_logistic, population_weights
from shelfcast.sources.scratch import Checkpoints

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 2000
MIN_MARGIN = 0.1

MAX_ORDER = 5
BUCKET_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BLOCK_BYTES = 2**15
# Weights are quantised to multiples of 1/256, so per-text sums are exact regardless of batching.
WEIGHT_UNIT = 256
# Cap each byte's contribution so a mixed-language text is assigned its majority language.
MAX_VOTE = 2 * WEIGHT_UNIT
SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces, as they carry little signal.
LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else SPACE for b in range(256)], np.uint8
)
# Prior slope and intercept for calibrating each bit's log odds.
PRIOR_CALIBRATION = np.array([1.0, 0.0])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size is fixed by the hash table and code: 0.5 MB per code bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray | None = None
    calibration: np.ndarray | None = None
    reliability: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its probability and margin over the runner-up."""
        probs = np.ones((len(texts), len(self.languages)))
        if len(self.languages) > 1:
            slopes, intercepts = self.calibration.T
            logits = _compute_bit_scores(self.weights, texts) * slopes + intercepts
            probs = output_codes.decode(self.code, self.reliability, logits)
        probs *= pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)[:, None]
        # Prepend two zero columns: one for "undetermined" and one as a fallback runner-up.
        probs = np.pad(probs, ((0, 0), (2, 0)))
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
        return labels[probs.argmax(axis=1)], best, best - second_best


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on the full text of at most ``rows_per_language`` documents per language.

    Executors count n-grams in three quarters of the sample. The rest is held out to calibrate each
    bit and measure its reliability. Rows with a null key, label or text are ignored, and keys are
    deduplicated. A model with no languages predicts ``und``; a model with one predicts that one.
    """
    with Checkpoints():
        sample = draw_sample(
            docs, docs, rows_per_language, key=key, text=text, label=label
        )
        labels = sorted(sample.label_counts)
        languages = list(map(str, labels))
        code = output_codes.build_codewords(len(labels))
        if len(labels) < 2:
            return LanguageModel(languages, code)
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        df = sample.rows.withColumn("language", label_index)
        weights = _fit_bit_classifiers(df.filter("NOT calibrates"), code)
        scorer = partial(_bit_scores_kernel, weights)
        scored_df = apply_kernel(
            df.filter("calibrates"), F.col("text"), scorer, "bits array<double>"
        )
        holdout = scored_df.select("language", "rank", "bits").toArrow()

    holdout = holdout.sort_by([("language", "ascending"), ("rank", "ascending")])
    classes = holdout["language"].to_numpy()
    bit_scores = pc.list_flatten(holdout["bits"]).to_numpy().reshape(-1, code.shape[1])
    row_weights = population_weights(
        classes, np.array([sample.label_counts[name] for name in labels])
    )
    calibration = np.array(
        [
            fit_logistic(
                np.vander(scores, 2),
                signs[classes] > 0,
                row_weights,
                PRIOR_CALIBRATION,
                pull=1.0,
            )
            for scores, signs in zip(bit_scores.T, code.T)
        ]
    )
    logits = bit_scores * calibration[:, 0] + calibration[:, 1]
    reliability = output_codes.bit_reliability(code, logits, classes)
    return LanguageModel(languages, code, weights, calibration, reliability)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    *,
    text: str = "text",
) -> DataFrame:
    """Append ``lang_pred``, its ``score`` from 0 to 1, its ``margin`` and ``ambiguous``.

    The margin is the difference between the top two scores; below ``min_margin`` a text is
    ambiguous. Ties go to the language that sorts first. Texts that are null, empty or have no
    letters are ``und`` with score 0, and ambiguous. Texts are never truncated, rows are scored
    independently, and an empty input returns an empty result. Output columns overwrite existing
    columns of the same name.
    """
    output_schema = "lang_pred string, score double, margin double"
    predictions_df = apply_kernel(docs, whole_text(text), model.predict, output_schema)
    is_ambiguous = (F.col("margin") < min_margin) | (F.col("score") == 0)
    return predictions_df.withColumn("ambiguous", is_ambiguous)


def _fit_bit_classifiers(train_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Return, per bucket and bit, the log ratio of mean frequencies in the +1 and -1 languages."""
    prepare_workers(train_df.sparkSession)
    ngram_counts = (
        train_df.select("language", "text")
        .mapInArrow(_count_ngrams, "language long, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n"))
        .toArrow()
    )
    language, bucket, n = (column.to_numpy() for column in ngram_counts.columns)
    frequencies = np.zeros((2**BUCKET_BITS, len(code)), np.float32)
    frequencies[bucket, language] = n / np.bincount(language, n)[language]
    # Smooth both classes equally so that an unseen n-gram favours neither.
    smoothing = len(code) / max(n.sum(), 1)
    class_weights = (
        mask / mask.sum(axis=0, dtype=np.float32) for mask in (code > 0, code < 0)
    )
    log_pos, log_neg = (
        np.log(frequencies @ w + np.float32(smoothing)) for w in class_weights
    )
    return np.rint((log_pos - log_neg) * WEIGHT_UNIT).astype(np.int16)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(2**BUCKET_BITS, np.int64)
            for *_, buckets in _hash_ngrams(*_normalise_texts(texts)):
                np.add.at(counts, buckets.ravel(), 1)
            seen_buckets = np.flatnonzero(counts)
            columns = {
                "language": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
            }
            yield pa.record_batch(columns | {"n": counts[seen_buckets]})


def _compute_bit_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's log ratio per bit, divided by sqrt(n-gram count) as n-grams overlap."""
    data, offsets = _normalise_texts(texts)
    sums = np.zeros((len(texts), weights.shape[1]), np.int64)
    for rows, starts, buckets in _hash_ngrams(data, offsets):
        votes = weights.take(buckets, axis=0).sum(axis=0, dtype=np.int32)
        sums[rows] += np.add.reduceat(
            votes.clip(-MAX_VOTE, MAX_VOTE), starts, dtype=np.int64
        )
    return sums / WEIGHT_UNIT / np.sqrt(MAX_ORDER * np.diff(offsets))[:, None]


def _bit_scores_kernel(weights: np.ndarray, texts: pa.Array) -> list[list]:
    return [_compute_bit_scores(weights, texts).tolist()]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, collapse separators to single spaces, and pad so no n-gram spans two texts."""
    padding, sep = (pa.scalar(part, texts.type) for part in (" " * (MAX_ORDER - 1), ""))
    data, offsets = utf8_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts), padding, sep)
    )
    data = LETTERS_ONLY[data]
    keep_mask = (data != SPACE) | (np.roll(data, 1) != SPACE)
    keep_mask[offsets[1:, None] - np.arange(1, MAX_ORDER)] = True
    return data[keep_mask], prefix_sums(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's text indices, their start offsets, and buckets by n-gram order and byte."""
    padded = np.pad(data, (MAX_ORDER, 0), constant_values=SPACE)
    for start in range(0, len(data), BLOCK_BYTES):
        stop = min(start + BLOCK_BYTES, len(data))
        hashes = np.zeros(stop - start, np.uint32)
        buckets = np.empty((MAX_ORDER, stop - start), np.int64)
        for lag in range(MAX_ORDER):
            hashes += padded[start + MAX_ORDER - lag : stop + MAX_ORDER - lag]
            hashes *= HASH_MULTIPLIER
            buckets[lag] = hashes >> (32 - BUCKET_BITS)
        rows = np.arange(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets
