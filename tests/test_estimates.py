"""Tests for approximate and randomized queries against exact results and error bounds."""

import numpy as np
import pytest

from shelfcast.operators.sampling import sample_series
from shelfcast.plans import preparing, profiling, scoring
from shelfcast.plans.inputs_sql import (
    BY_LEVEL_CTE,
    CELLS_CTE,
    CELLS_WITH_FIRST_SALE_CTE,
)
from tests.support import EDGE_CASES, assert_same_rows, rows_of, run_sql

RANK_ERROR = 0.005


def parametrize_datasets(query):
    """Parametrize a test with the query's results on the edge-case and sf0.01 datasets."""
    cases = [
        pytest.param(t, marks=pytest.mark.result_of(query, t))
        for t in (EDGE_CASES, "sf0.01")
    ]
    return pytest.mark.parametrize("tables", cases)


def assert_quantiles_within_rank_error(
    result, exact, keys: list[str], count_col: str
) -> None:
    estimates = result.to_pandas().set_index(keys)
    groups = exact.to_pandas().groupby(keys).x
    assert estimates[count_col].to_dict() == groups.size().to_dict()
    for key, values in groups:
        for name, estimate in estimates.loc[key].drop(count_col).items():
            quantile, n = int(name[1:]) / 100, len(values)
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + RANK_ERROR) * n + 1
            assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * n - 1


@parametrize_datasets(profiling.approx_sales_quantiles)
def test_sales_quantiles(result, folder, tables):
    exact_sql = f"""WITH {CELLS_WITH_FIRST_SALE_CTE} SELECT store_id, dept_id, sales AS x
        FROM dated_cells WHERE d_num >= first_sale AND sales IS NOT NULL"""
    keys = ["store_id", "dept_id"]
    assert_quantiles_within_rank_error(
        result, run_sql(folder, exact_sql), keys, "n_cells"
    )


@parametrize_datasets(scoring.approx_error_quantiles)
def test_error_quantiles(result, folder, tables):
    exact_sql = f"""WITH {BY_LEVEL_CTE} SELECT level, entity, sales - pred_q50 AS x
        FROM (FROM by_level UNION ALL SELECT 'Total', 'Total', * FROM base_forecasts)
        WHERE sales IS NOT NULL"""
    keys = ["level", "entity"]
    assert_quantiles_within_rank_error(
        result, run_sql(folder, exact_sql), keys, "n_rows"
    )


@parametrize_datasets(profiling.approx_selling_items)
def test_distinct_selling_item_counts_are_within_tolerance(result, folder, tables):
    mismatches_sql = f"""WITH {CELLS_CTE},
        sold AS (
            SELECT unnest(['Store', 'State', 'Total']) AS level,
                unnest([store_id, state_id, 'Total']) AS entity, wm_yr_wk, item_id, sales
            FROM cells JOIN retail_calendar USING (d) WHERE sales > 0
        ),
        exact AS (
            SELECT level, entity, wm_yr_wk, sum(sales) AS total, count(DISTINCT item_id) AS n
            FROM sold GROUP BY ALL
        )
        SELECT level, entity, wm_yr_wk FROM exact FULL JOIN result USING (level, entity, wm_yr_wk)
        WHERE units IS DISTINCT FROM total OR abs(n_items - n) > greatest(0.05 * n, 3)"""
    assert run_sql(folder, mismatches_sql, result=result).to_pylist() == []


@parametrize_datasets(preparing.sample_series)
def test_samples_ten_percent_of_each_stratum(result, folder, tables):
    stratum_keys = ["store_id", "dept_id"]
    series = run_sql(folder, "SELECT store_id, dept_id, id FROM wide_sales").to_pandas()
    samples_by_stratum = result.to_pandas().groupby(stratum_keys)
    assert len(samples_by_stratum) == len(series.groupby(stratum_keys))
    for key, ids in series.groupby(stratum_keys).id:
        sample = samples_by_stratum.get_group(key)
        assert sorted(sample.draw_no) == list(range(1, (len(ids) + 9) // 10 + 1))
        assert sample.id.is_unique and sample.id.isin(ids).all()
        assert sample.weight.sum() == pytest.approx(len(ids))


def test_sample_depends_on_seed_but_not_row_order(odd_raw):
    sample_df = sample_series(odd_raw.wide)
    assert_same_rows(
        sample_series(odd_raw.wide.repartition(5).orderBy("d_9")), sample_df
    )
    assert rows_of(sample_series(odd_raw.wide, seed=1)) != rows_of(sample_df)


@pytest.mark.result_of(profiling.cluster_series, "sf0.01")
def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    result, folder
):
    sql = f"""WITH {CELLS_CTE} SELECT id, d_num % 7 AS weekday, fsum(sales) AS units
        FROM cells WHERE sales > 0 GROUP BY ALL"""
    weekday_sales = (
        run_sql(folder, sql).to_pandas().pivot(index="id", columns="weekday").fillna(0)
    )
    members = result.to_pandas().set_index("id").sort_index()
    units = weekday_sales.sum(axis=1).to_numpy()
    labels = members.cluster_no.to_numpy()
    assert (
        list(members.index) == list(weekday_sales.index)
        and (members.units == units).all()
    )

    profiles = weekday_sales.to_numpy() / units[:, None]
    centroids = [
        np.average(profiles[labels == k], 0, units[labels == k]) for k in range(4)
    ]
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        members.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    total_inertia = units @ np.square(profiles - np.average(profiles, 0, units)).sum(
        axis=1
    )
    assert units @ np.square(members.distance) <= total_inertia / 2
