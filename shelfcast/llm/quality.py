"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and one on bad. A text that resembles the good
examples compresses better with the good dictionary, and logistic calibration converts the bytes
saved per input byte into a probability. Highly repetitive text compresses to almost nothing with
either dictionary and shows little gain, so the calibration also uses the compression ratio.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.llm.kernels import apply_kernel, utf8_buffer, whole_text
from shelfcast.llm.training import (
    draw_sample,
    fit_logistic,
    population_weights,
    sigmoid,
)
from shelfcast.sources.scratch import Checkpoints

BAD, GOOD = 0, 1
ROWS_PER_LABEL = 4000
BYTES_PER_LABEL = 8 * 2**20
THRESHOLD = 0.3

DICTIONARY_BYTES = 128 * 2**10
MIN_TRAINING_BYTES = 16 * 2**10
LEVEL = 3
# Compress in chunks so that long texts match against the dictionary rather than their own content.
CHUNK_BYTES = 512
# Text length at which the confidence weight is 0.5; it approaches 1 for long texts.
HALF_CONFIDENCE_BYTES = 128
# Prior logistic coefficients for gain, shrinkage, confidence and the intercept.
PRIOR_CALIBRATION = np.array([50.0, 0.0, 0.0, 0.0])
PRIOR_STRENGTH = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries of at most 128 KB each, and four calibration coefficients."""

    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: np.ndarray

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's gain, shrinkage and length in bytes.

        Gain is the bytes saved per input byte by the good dictionary relative to the bad one.
        Shrinkage is the log compression ratio achieved by the better of the two.
        """
        compressors = _make_compressor(self.bad_dictionary), _make_compressor(
            self.good_dictionary
        )
        compressed_sizes = [
            [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            for chunks in map(
                _split_into_chunks, texts.cast(pa.large_binary()).to_pylist()
            )
        ]
        lengths = np.diff(utf8_buffer(texts)[1])
        bad_size, good_size, raw_size = np.maximum(
            [*np.transpose(compressed_sizes), lengths], 1
        )
        return (
            (bad_size - good_size) / raw_size,
            np.log(raw_size / np.minimum(bad_size, good_size)),
            lengths,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability of being good, and its compression gain."""
        gains, shrinkages, lengths = self.measure(texts)
        probabilities = sigmoid(
            _build_features(gains, shrinkages, lengths) @ self.calibration
        )
        return probabilities * (lengths > 0), gains


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on at most ``rows_per_label`` documents for each label, 0 (bad) and 1 (good).

    Three quarters of the sample, up to ``bytes_per_label`` of whole texts, are collected to train
    each dictionary. The rest are compressed on the executors to calibrate the score. Other labels,
    null keys and empty texts are ignored, and keys are deduplicated. If either label has no texts,
    the model predicts the smoothed base rate of good labels for every text.
    """
    valid_labels = labels.withColumn(label, as_column(label).try_cast("int"))
    valid_labels = valid_labels.filter(as_column(label).isin(BAD, GOOD))
    with Checkpoints():
        sample = draw_sample(
            docs, valid_labels, rows_per_label, key=key, text=text, label=label
        )
        counts = np.array([sample.label_counts.get(value, 0) for value in (BAD, GOOD)])
        bad_dict, good_dict = _build_dictionaries(
            sample.rows.filter("NOT calibrates"), bytes_per_label
        )
        if not (bad_dict and good_dict):
            base_odds = (counts[GOOD] + 1) / (counts[BAD] + 1)
            return QualityModel(b"", b"", np.array([0, 0, 0, np.log(base_odds)]))
        model = QualityModel(bad_dict, good_dict, PRIOR_CALIBRATION)
        calibration_df = sample.rows.filter("calibrates")
        output_schema = "gain double, shrinkage double, length long"
        metrics_df = apply_kernel(
            calibration_df, F.col("text"), model.measure, output_schema
        )
        metrics_table = metrics_df.select(
            "label", "gain", "shrinkage", "length"
        ).toArrow()

    metrics_table = metrics_table.sort_by(
        [(name, "ascending") for name in metrics_table.column_names]
    )
    targets, *metrics = (column.to_numpy() for column in metrics_table.columns)
    features = _build_features(*metrics)
    weights = population_weights(targets, counts)
    coefficients = fit_logistic(
        features, targets == GOOD, weights, PRIOR_CALIBRATION, PRIOR_STRENGTH
    )
    return replace(model, calibration=coefficients)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``compression_gain`` and ``predicted`` (1 if ``score >= threshold``).

    Null or empty texts score 0. Texts are never truncated, identical texts get identical scores,
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    output_schema = "score double, compression_gain double"
    scored = apply_kernel(docs, whole_text(text), model.predict, output_schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_dictionaries(rows: DataFrame, bytes_per_label: int) -> list[bytes]:
    """Build similarly sized bad and good dictionaries, excluding lines common to both labels.

    Shared boilerplate would bias scores towards whichever dictionary happened to include it.
    """
    length = F.octet_length("text")
    examples = (
        rows.filter(length <= bytes_per_label)
        .withColumn(
            "so_far", F.sum(length).over(Window.partitionBy("label").orderBy("rank"))
        )
        .filter(F.col("so_far") <= bytes_per_label)
        .select("label", "rank", "text")
        .collect()
    )
    lines_by_label = ([], [])
    for label, _, text in sorted(examples):
        lines_by_label[label].extend(text.encode().splitlines())
    shared = set(lines_by_label[BAD]) & set(lines_by_label[GOOD])
    corpora = [
        b"\n".join(line for line in lines if line not in shared)
        for lines in lines_by_label
    ]
    size = max(MIN_TRAINING_BYTES, min(DICTIONARY_BYTES, *map(len, corpora)))
    return [_train_dictionary(corpus, size) for corpus in corpora]


def _train_dictionary(corpus: bytes, size: int) -> bytes:
    """Train a Zstandard dictionary, or return the raw corpus if it is too small to train on."""
    if len(corpus) <= MIN_TRAINING_BYTES:
        return corpus
    return zstandard.train_dictionary(
        size, _split_into_chunks(corpus), k=256, d=6, level=LEVEL
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(LEVEL, zstd_dict, write_dict_id=False)


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _build_features(
    gains: np.ndarray, shrinkages: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    confidence = lengths / (lengths + HALF_CONFIDENCE_BYTES)
    return np.column_stack(
        [gains * confidence, shrinkages * confidence, confidence, np.ones(len(gains))]
    )
