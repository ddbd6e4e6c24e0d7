"""Tests for the output rows and out-of-sample accuracy of the full-size model queries."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import modelling, steps
from shelfcast.plans.inputs_sql import CELLS_CTE, FEATURES_CTE
from shelfcast.schema import QUANTILE_COLUMNS, SALES_FEATURES
from tests.support import EDGE_CASES, assert_same_rows, data_folder, run_sql

DATASET = "sf0.01"
KEY_COLUMNS = ["id", "d_num"]


@cache
def feature_rows(state: str | None = "CA") -> pd.DataFrame:
    features_pdf = run_sql(
        data_folder(DATASET), f"WITH {FEATURES_CTE} SELECT * FROM features"
    ).to_pandas()
    return features_pdf[features_pdf.state_id == state] if state else features_pdf


def split(
    state: str | None = "CA", days_back: int = 0
) -> tuple[pd.DataFrame, pd.DataFrame]:
    features_pdf = feature_rows(state)
    days_ahead = features_pdf.d_num - (features_pdf.d_num.max() - days_back - 28)
    return features_pdf[days_ahead <= 0], features_pdf[days_ahead.between(1, 28)]


def rmse(actual, forecast) -> float:
    return np.sqrt(np.mean(np.square(actual - forecast)))


def pinball_loss(actual, forecast, alpha: float) -> float:
    return np.maximum(
        alpha * (actual - forecast), (alpha - 1) * (actual - forecast)
    ).mean()


def validate_scored_rows(result, expected: pd.DataFrame) -> pd.DataFrame:
    """Assert the result has the expected rows and only finite numbers; return it sorted by key."""
    scored = result.to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)
    expected = expected[[*KEY_COLUMNS, "sales"]].sort_values(
        KEY_COLUMNS, ignore_index=True
    )
    pd.testing.assert_frame_equal(scored[expected.columns], expected)
    assert np.isfinite(scored.select_dtypes("number")).all(axis=None)
    return scored


@pytest.mark.result_of(modelling.point_backtest, DATASET)
def test_point_model_beats_mean_baseline(result):
    train, holdout = split()
    scored = validate_scored_rows(result, holdout)
    model_rmse = rmse(scored.sales, scored.prediction)
    assert scored.prediction.min() > 0 and np.allclose(scored.holdout_rmse, model_rmse)
    assert model_rmse < 0.9 * rmse(holdout.sales, train.sales.mean())


@pytest.mark.result_of(modelling.quantile_backtest, DATASET)
def test_quantile_models_beat_constant_quantiles(result):
    train, holdout = split()
    scored = validate_scored_rows(result, holdout)
    for column, alpha in (("pred_q50", 0.5), ("pred_q95", 0.95)):
        baseline_loss = pinball_loss(scored.sales, train.sales.quantile(alpha), alpha)
        assert pinball_loss(scored.sales, scored[column], alpha) < 0.9 * baseline_loss
    assert (scored.sales < scored.pred_q5).mean() <= 0.1
    assert 0.01 <= (scored.sales > scored.pred_q95).mean() <= 0.1


@pytest.mark.result_of(modelling.validation_curve, DATASET)
def test_train_and_holdout_rmse_decrease_with_more_trees(result):
    curve = result.to_pandas().set_index("round_no").sort_index()
    assert list(curve.index) == list(range(1, 151))
    assert set(zip(curve.train_rows, curve.holdout_rows)) == {tuple(map(len, split()))}
    errors = curve[["train_rmse", "holdout_rmse"]]
    assert (errors.loc[150] < 0.9 * errors.loc[1]).all()


@pytest.mark.result_of(modelling.feature_importance, DATASET)
def test_item_id_and_sales_features_dominate_feature_importance(result):
    importance = result.to_pandas().set_index("feature")
    assert len(importance) == 22 and importance.gain_share.sum() == pytest.approx(1)
    assert importance.n_splits["state_id"] == 0
    assert importance.gain_share[["item_id", *SALES_FEATURES]].sum() > 0.5


@pytest.mark.result_of(modelling.score_saved_models, DATASET)
def test_saved_models_score_unseen_states(result):
    scored = validate_scored_rows(result, split(None)[1])
    assert scored.prediction.min() > 0
    assert rmse(scored.sales, scored.prediction) < rmse(
        scored.sales, split()[0].sales.mean()
    )


@pytest.mark.result_of(modelling.forecast_next_28_days, DATASET)
def test_future_forecasts_correlate_with_recent_sales(result, folder):
    forecasts = result.to_pandas()
    history = feature_rows(None)
    last_day = history.d_num.max()
    expected_keys = [
        (id_, last_day + k) for id_ in sorted(set(history.id)) for k in range(1, 29)
    ]
    assert sorted(zip(forecasts.id, forecasts.d_num)) == expected_keys
    mean_q5, mean_q50, mean_q95 = forecasts[list(QUANTILE_COLUMNS)].mean(skipna=False)
    assert mean_q5 < mean_q50 < mean_q95
    recent_sales_sql = f"""WITH {CELLS_CTE} SELECT id, fsum(coalesce(sales, 0)) AS units
        FROM cells WHERE d_num > {last_day - 28} GROUP BY id"""
    recent_units = run_sql(folder, recent_sales_sql).to_pandas().set_index("id").units
    q95_by_series = forecasts.groupby("id").pred_q95.mean()
    assert q95_by_series.rank().corr(recent_units[q95_by_series.index].rank()) > 0.7


@pytest.mark.result_of(modelling.rolling_origin_backtest, DATASET)
def test_rolling_origin_scores_each_fold_on_its_holdout(result):
    folds = [split(days_back=days) for days in (56, 28, 0)]
    expected = pd.concat(
        holdout.assign(known=train.sales.mean()) for train, holdout in folds
    )
    scored = validate_scored_rows(result, expected)
    assert (scored.d_num - scored.origin_day).between(1, 28).all()
    for _, fold in scored.groupby("origin_day"):
        assert np.allclose(fold.fold_rmse, rmse(fold.sales, fold.prediction))
    assert rmse(scored.sales, scored.prediction) < 0.9 * rmse(
        expected.sales, expected.known
    )


@pytest.mark.result_of(modelling.tune_point_model, DATASET)
def test_tuning_selects_lowest_validation_rmse(result):
    candidates, (train, validation) = result.to_pandas(), split(days_back=28)
    assert len(candidates.groupby(["tweedie_power", "learning_rate", "n_rounds"])) == 12
    (chosen,) = candidates[candidates.chosen].itertuples()
    assert (chosen.train_rows, chosen.validation_rows) == (len(train), len(validation))
    assert chosen.validation_rmse == candidates.validation_rmse.min()
    assert chosen.validation_rmse < 0.9 * rmse(validation.sales, train.sales.mean())


@pytest.mark.result_of(modelling.recursive_backtest, DATASET)
def test_recursive_forecasts_beat_mean_baseline(result):
    train, holdout = split()
    scored = validate_scored_rows(result, holdout)
    assert (scored.horizon == scored.d_num - train.d_num.max()).all()
    assert rmse(scored.sales, scored.prediction) < 0.9 * rmse(
        holdout.sales, train.sales.mean()
    )


@pytest.mark.result_of(modelling.per_store_backtest, DATASET)
def test_store_models_beat_store_means(result):
    train, holdout = split(None)
    scored = validate_scored_rows(result, holdout)
    sales_by_store = train.groupby("store_id").sales
    assert (
        scored.store_train_rows == scored.store_id.map(sales_by_store.size()).fillna(0)
    ).all()
    store_means = scored.store_id.map(sales_by_store.mean())
    assert rmse(scored.sales, scored.prediction) < 0.9 * rmse(scored.sales, store_means)


@pytest.mark.result_of(modelling.tweedie_linear_backtest, DATASET)
def test_linear_model_matches_full_batch_newton_method(result):
    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        log_means = np.log1p(pdf[["rolling_mean_7", "rolling_mean_28"]])
        return np.column_stack([np.eye(7)[pdf.d_num % 7], log_means])

    train, holdout = split(None)
    x_train = build_design_matrix(train)
    y_train = train.sales.to_numpy()
    weights = np.zeros(9)
    for _ in range(25):
        sqrt_mu = np.exp(x_train @ weights / 2)
        hessian = x_train.T * (sqrt_mu + y_train / sqrt_mu) / 2 @ x_train
        weights -= np.linalg.solve(hessian, x_train.T @ (sqrt_mu - y_train / sqrt_mu))
    expected = np.exp(build_design_matrix(holdout.sort_values(KEY_COLUMNS)) @ weights)
    np.testing.assert_allclose(
        validate_scored_rows(result, holdout).prediction, expected, rtol=1e-7
    )


def edge_case_param(query, *values):
    return pytest.param(
        *values, id=query.__name__, marks=pytest.mark.result_of(query, EDGE_CASES)
    )


@pytest.mark.parametrize(
    ("output", "n_trees"),
    [
        edge_case_param(steps.fit_point_model, "prediction", 150),
        edge_case_param(steps.fit_quantile_models, "pred_q50", 100),
    ],
)
def test_every_tree_has_valid_splits(result, output, n_trees):
    splits = result.to_pandas().query("output == @output")
    assert set(splits.tree_no) == set(range(1, n_trees + 1))
    assert splits.eval("node < 2 ** depth and gain > 0").all()


@pytest.mark.parametrize(
    "outputs",
    [
        edge_case_param(steps.predict_point, ["prediction"]),
        edge_case_param(steps.predict_quantiles, list(QUANTILE_COLUMNS)),
    ],
)
def test_prediction_preserves_edge_case_rows(result, folder, outputs):
    holdout_sql = f"WITH {FEATURES_CTE} SELECT * FROM features QUALIFY d_num >= max(d_num) OVER () - 27"
    assert set(result["state_id"].to_pylist()) == {"CA", "TX", "WI"}
    assert_same_rows(result.drop_columns(outputs), run_sql(folder, holdout_sql))
    assert np.isfinite(result.select(outputs).to_pandas()).all(axis=None)


@pytest.mark.result_of(steps.save_model, EDGE_CASES)
def test_saved_dictionary_contains_only_training_categories(result):
    events = result.to_pandas().query("column_name == 'event_name_1'").category
    assert set(events) == {None, 'Fête, "grande"', "Winter"}
    assert set(result.to_pandas().query("column_name == 'state_id'").category) == {
        "CA",
        "TX",
        "WI",
    }
