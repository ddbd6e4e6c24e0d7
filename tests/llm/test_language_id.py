"""Tests for language identification and its error-correcting output codes."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import output_codes, queries
from shelfcast.llm.language_id import fit_language_model, identify_language
from shelfcast.llm.training import draw_sample
from tests.llm.support import (
    LONG_TEXT,
    SYLLABLES,
    documents,
    collect_sorted,
    make_text_df,
    prose,
    add_extra_columns,
)
from tests.support import count_plan_operators, data_folder, rows_of, make_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [(prose(40, seed, lang), lang) for lang in SYLLABLES for seed in range(24)]


def make_labelled_df(spark, rows):
    return make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(spark, [*EXAMPLES, (None, "west"), ("sk or", None)])
    )


@pytest.mark.parametrize("n_classes", [4, 5, 7, 40])
def test_decoding_corrects_errors_up_to_half_the_code_distance(n_classes):
    codewords = output_codes.build_codewords(n_classes)
    n_errors = (output_codes.least_distance(codewords) - 1) // 2
    assert n_errors >= 1 and (np.ptp(codewords, axis=0) == 2).all()
    flips = np.where(np.arange(codewords.shape[1]) < n_errors, -1, 1)
    logits = (
        3.0
        * codewords
        * np.random.default_rng(0).permuted(np.tile(flips, (n_classes, 1)), axis=1)
    )
    probabilities = output_codes.decode(
        codewords, np.full(codewords.shape, 1 / codewords.shape[1]), logits
    )
    assert probabilities.argmax(axis=1).tolist() == list(range(n_classes))


def test_decoding_downweights_unreliable_bits_per_class():
    codewords = output_codes.build_codewords(4)
    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    noisy_logits = 2.0 * codewords[0]
    noisy_logits[unreliable_bits] *= -1
    labels = np.repeat(np.arange(4), 50)
    train_logits = np.vstack([noisy_logits, 2.0 * codewords[1:]])[labels]
    bit_weights = output_codes.bit_reliability(codewords, train_logits, labels)
    assert (
        output_codes.decode(
            codewords, np.full(codewords.shape, 1 / 7), noisy_logits[None]
        ).argmax()
        == 1
    )
    assert output_codes.decode(codewords, bit_weights, noisy_logits[None]).argmax() == 0


def test_classifies_unseen_texts_in_seven_languages(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [prose(12, 100 + seed, lang).upper() for seed, lang in enumerate(expected)]
    actual = collect_sorted(identify_language(documents(spark, texts), model))
    assert [row["lang_pred"] for row in actual] == expected
    assert all(0.5 < row["score"] <= 1 and not row["ambiguous"] for row in actual)


def test_mixed_language_text_is_flagged_ambiguous(spark, model):
    mixed_texts = [
        f"{prose(n, 1, 'isle')} {prose(400 - n, 1, 'hill')}" for n in range(401)
    ]
    actual = collect_sorted(identify_language(documents(spark, mixed_texts), model))
    assert (actual[0]["lang_pred"], actual[-1]["lang_pred"]) == ("hill", "isle")
    ambiguous_ids = [row["doc_id"] for row in actual if row["ambiguous"]]
    assert ambiguous_ids and 100 < min(ambiguous_ids) and max(ambiguous_ids) < 300


def test_texts_without_letters_are_undetermined(spark, model):
    docs = make_text_df(spark, [(0, None), (1, ""), (1, ""), (None, "12 + 3 = 15 🙂")])
    actual = rows_of(identify_language(docs, model), "lang_pred", "score", "ambiguous")
    assert actual == [("und", 0.0, True)] * 4


def test_long_text_is_not_truncated(spark, model):
    docs = documents(spark, [f"{prose(20_000, 0, 'isle')} {LONG_TEXT}"])
    assert rows_of(identify_language(docs, model), "lang_pred") == [("west",)]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["", "ka", prose(9000, 1, "east"), " sk th", "", "ño"]
    batch_scores = model.predict(pa.array(texts))[1]
    individual_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    np.testing.assert_allclose(batch_scores, individual_scores, rtol=1e-12)


def test_overwrites_conflicting_columns_in_one_pass_without_shuffle(spark, model):
    docs = add_extra_columns(
        documents(spark, [prose(20, 0)]), "SCORE", "ambiguous", "bits"
    )
    result_df = identify_language(docs, model).where("score > 0.5")
    assert rows_of(result_df, "bits", "lang_pred", "ambiguous") == [
        ("bits", "west", False)
    ]
    assert (
        count_plan_operators(
            identify_language(docs, model).where("score > 0.5"), "ArrowEvalPython"
        )
        == 1
    )
    assert count_plan_operators(identify_language(docs, model), "Exchange") == 0


@pytest.mark.parametrize("rows, answer", [([], "und"), ([("ka hu", "isle")], "isle")])
def test_model_trained_on_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(make_labelled_df(spark, rows))
    result_df = identify_language(documents(spark, ["sk or", "7"]), model)
    assert rows_of(result_df, "doc_id", "lang_pred") == [(0, answer), (1, "und")]
    assert identify_language(documents(spark, []), model).count() == 0


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("ka hu", "b"), ("ka hu", "a")])
    )
    result_df = identify_language(documents(spark, ["ka hu"]), model)
    assert rows_of(result_df, "lang_pred", "score", "ambiguous") == [("a", 0.5, True)]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs = make_labelled_df(spark, EXAMPLES)
    samples = [
        draw_sample(df, df, 5, key="doc_id", text="text", label="lang").rows
        for df in (docs, docs.repartition(7))
    ]
    assert rows_of(samples[0]) == rows_of(samples[1])
    assert max(n for _, n in rows_of(samples[0].groupBy("label").count())) == 5


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    predictions = queries.document_languages(spark, data_dir).toArrow().to_pandas()
    ground_truth = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    held_out = predictions.merge(ground_truth).query("held_out")
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
