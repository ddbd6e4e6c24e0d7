"""Tests that extra price table columns propagate to downstream tables and models."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from shelfcast.models.boosted import load_model
from shelfcast.operators.features import build_features
from shelfcast.operators.joins import join_calendar, join_prices
from shelfcast.operators.narrowing import INTEGER_TYPES, build_type_plan
from shelfcast.operators.panel import build_master, build_master_type_plan, unpivot_days
from shelfcast.operators.series_features import feature_table
from shelfcast.sources.tables import load
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def raw(odd_raw):
    extra_columns = {
        "facings": F.expr(
            "if(wm_yr_wk = 9999 OR item_id = 'unsold', 70000, wm_yr_wk % 5)"
        ),
        "tier": F.when(F.col("sell_price") > 2, "high"),
    }
    return odd_raw._replace(prices=odd_raw.prices.withColumns(extra_columns))


def test_master_and_feature_tables_match_reference_join(raw):
    joined_df = join_prices(
        join_calendar(unpivot_days(raw.wide), raw.calendar), raw.prices
    )
    assert_same_rows(build_master(*raw, None), joined_df)
    assert_same_rows(feature_table(*raw), build_features(joined_df))


@pytest.mark.parametrize("state", ["CA", None])
def test_master_type_plan_matches_types_inferred_from_daily_rows(raw, state):
    columns = ("column_name", "min_value", "max_value", "narrow_type")
    expected_df = build_type_plan(build_master(*raw, state), INTEGER_TYPES)
    assert rows_of(build_master_type_plan(*raw, state), *columns) == rows_of(
        expected_df, *columns
    )


def test_duplicate_weekly_price_raises(odd_raw):
    duplicated_prices_df = odd_raw.prices.union(
        odd_raw.prices.filter("item_id = 'steady'").limit(1)
    )
    with pytest.raises(
        SparkRuntimeException, match="CA_2 has several prices for item steady"
    ):
        build_master(odd_raw.wide, odd_raw.calendar, duplicated_prices_df).collect()
