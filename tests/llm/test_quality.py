"""Tests for the compression-based quality classifier."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.training import fit_logistic, sigmoid
from tests.llm.support import (
    LONG_TEXT,
    documents,
    collect_sorted,
    junk,
    make_text_df,
    prose,
    add_extra_columns,
)
from tests.support import data_folder, rows_of, make_df

LABEL_SCHEMA = "doc_id long, quality int"
FOOTER = "Subscribe to our made-up newsletter for weekly offers, and follow us everywhere you go"
GOOD_TEXTS = [prose(20 + seed, seed) for seed in range(200)] + [
    f"{prose(50, 200)}\n{FOOTER}"
]
BAD_TEXTS = [f"{junk(20 + seed, seed)}\n{FOOTER}" for seed in range(300, 360)]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = list(
        enumerate([1] * len(GOOD_TEXTS) + [0] * len(BAD_TEXTS) + [0, None])
    )
    labels = make_df(
        spark, [*label_rows, label_rows[0], (None, 1), (9999, 0), (3, 7)], LABEL_SCHEMA
    )
    return fit_quality_model(
        documents(spark, [*GOOD_TEXTS, *BAD_TEXTS, None, "x"]), labels
    )


def test_classifies_unseen_prose_and_junk(spark, model):
    texts = [
        make_text(80, seed) for make_text in (prose, junk) for seed in range(1000, 1020)
    ]
    actual = collect_sorted(score_quality(documents(spark, texts), model))
    assert [row["predicted"] for row in actual] == [1] * 20 + [0] * 20
    assert all((row["compression_gain"] > 0) == row["predicted"] for row in actual)


def test_short_text_with_boilerplate_seen_in_both_classes_is_not_rejected(spark, model):
    docs = documents(spark, [f"{prose(25, 77)}\n{FOOTER}"])
    assert rows_of(score_quality(docs, model), "predicted") == [(1,)]


def test_distinguishes_repetitive_text_from_prose(spark):
    def make_repetitive_text(seed: int) -> str:
        """Generate low-quality text by repeating each of a few prose words."""
        return "".join(f"{word} " * 40 for word in prose(1 + seed % 5, seed).split())

    texts = [*GOOD_TEXTS, *BAD_TEXTS, *map(make_repetitive_text, range(40))]
    labels = make_df(
        spark, [(n, int(n < len(GOOD_TEXTS))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_quality_model(documents(spark, texts), labels)
    unseen_texts = [
        *map(make_repetitive_text, range(1000, 1030)),
        *(prose(80, seed) for seed in range(1000, 1030)),
    ]
    actual = collect_sorted(score_quality(documents(spark, unseen_texts), model))
    assert [row["predicted"] for row in actual] == [0] * 30 + [1] * 30


def test_long_texts_are_not_truncated(spark, model):
    docs = documents(
        spark, [f"{junk(2000, 1)} {LONG_TEXT}", f"{prose(2000, 1)} {junk(90_000, 1)}"]
    )
    assert rows_of(score_quality(docs, model), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    docs = make_text_df(
        spark, [(0, None), (1, ""), (2, prose(60, 1)), (2, prose(60, 1)), (None, "")]
    )
    actual = collect_sorted(
        score_quality(add_extra_columns(docs, "score", "predicted", "gain"), model)
    )
    assert [row["predicted"] for row in actual] == [0, 0, 1, 1, 0]
    assert actual[0]["score"] == actual[1]["score"] == 0 and actual[2] == actual[3]
    assert actual[0]["gain"] == "gain"
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, share):
    docs = documents(spark, ["one text", "another"])
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_df(spark, marks, LABEL_SCHEMA))
    )
    assert [row["score"] for row in collect_sorted(scored_df)] == pytest.approx(
        [share] * 2
    )


def test_trains_on_one_example_per_class(spark):
    docs = documents(spark, [junk(200, 1), prose(200, 1), junk(50, 3), prose(50, 3)])
    model = fit_quality_model(docs, make_df(spark, [(0, 0), (1, 1)], LABEL_SCHEMA))
    assert [row["predicted"] for row in collect_sorted(score_quality(docs, model))] == [
        0,
        1,
        0,
        1,
    ]


def test_logistic_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = np.vander(rng.normal(size=20_000), 2)
    labels = rng.random(20_000) < sigmoid(features @ [2.0, -1.0])
    coefficients = fit_logistic(
        features, labels, np.ones(20_000), np.array([50.0, 0.0]), pull=1e-3
    )
    np.testing.assert_allclose(coefficients, [2, -1], atol=0.1)


def test_held_out_accuracy_and_calibration(spark):
    data_dir = data_folder("sf0.1")
    predictions = queries.document_quality(spark, data_dir).toArrow().to_pandas()
    held_out = predictions.merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    ).query("held_out")
    assert (
        len(predictions) == 10_000
        and (predictions.predicted == (predictions.score >= 0.3)).all()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.02
