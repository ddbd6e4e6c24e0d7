"""Tests that saved models share encoded inputs only when their encoders match."""

from dataclasses import replace

from shelfcast.jobs.training import apply_saved_models, save_models
from shelfcast.models.boosted import ForecastModel, fit_quantile_models
from shelfcast.models.encoding import Encoder
from tests.support import assert_same_rows


def test_rows_are_encoded_once_per_distinct_dictionary(spark, tmp_path, monkeypatch):
    df = spark.range(600).selectExpr(
        "id", "string(id % 4) AS shop", "id % 4 * 5 AS sales"
    )
    model = fit_quantile_models(df, quantiles=[0.3, 0.6], n_trees=2)
    save_models(model, str(tmp_path))
    encode_calls = []
    original_add_inputs = Encoder.add_inputs
    monkeypatch.setattr(
        Encoder,
        "add_inputs",
        lambda *args: encode_calls.append(args) or original_add_inputs(*args),
    )
    scored_df = apply_saved_models(df, str(tmp_path), model.outputs)
    assert len(encode_calls) == 1
    assert_same_rows(scored_df, model.transform(df))

    q30_model, q60_model = map(model.only, model.outputs)
    dictionary_df = model.encoder.dictionary
    negated_encoder = replace(
        model.encoder, dictionary=dictionary_df.withColumn("lift", -dictionary_df.lift)
    )
    modified_model = ForecastModel(negated_encoder, q60_model.ensemble)
    save_models(modified_model, str(tmp_path))
    encode_calls.clear()
    scored_df = apply_saved_models(df, str(tmp_path), model.outputs)
    assert len(encode_calls) == 2
    assert_same_rows(scored_df, modified_model.transform(q30_model.transform(df)))
