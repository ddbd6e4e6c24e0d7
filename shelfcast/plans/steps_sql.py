"""DuckDB SQL for the results of :mod:`shelfcast.plans.steps`."""

from shelfcast.plans.featuring_sql import HIERARCHY_COLUMNS, category_codes_sql
from shelfcast.plans.inputs_sql import (
    BASELINE_CTE,
    CELLS_CTE,
    EXTRACT_CTE,
    FEATURES_CTE,
    FLOAT_SELECT_LIST,
    PANEL_CTE,
    PRICES_CTE,
    RECONCILED_CTE,
    UNTRIMMED_FEATURES_CTE,
)
from shelfcast.plans.scoring_sql import SCORECARD

READ_TABLE = WRITE_TABLE = f"WITH {PRICES_CTE} SELECT * FROM prices"

LOAD_FORECASTS = f"WITH {EXTRACT_CTE} SELECT * FROM extracted"

FILTER_STATE = "SELECT * FROM wide_sales WHERE state_id = 'CA'"

UNPIVOT_DAYS = f"WITH {CELLS_CTE} SELECT * EXCLUDE (d_num) FROM cells"

JOIN_CALENDAR = f"""
WITH {CELLS_CTE}
SELECT id, d, sales, k.* EXCLUDE (d) FROM cells LEFT JOIN retail_calendar k USING (d)"""

JOIN_PRICES = f"WITH {PANEL_CTE} SELECT id, d, sales, wm_yr_wk, sell_price FROM panel"

COLUMN_RANGES = f"""
WITH {CELLS_CTE}
SELECT d AS column_name, count(*) - count(sales) AS n_missing,
    CAST(min(sales) AS DOUBLE) AS min_value, CAST(max(sales) AS DOUBLE) AS max_value
FROM cells GROUP BY d"""

NARROW_TYPES = f"""
WITH {PRICES_CTE}
SELECT * REPLACE (CAST(wm_yr_wk AS SMALLINT) AS wm_yr_wk, CAST(sell_price AS FLOAT) AS sell_price)
FROM prices"""

DAY_NUMBER = f"WITH {CELLS_CTE} SELECT id, d_num, sales FROM cells"

SORT_PANEL = f"{DAY_NUMBER} ORDER BY id, d_num"

ADD_LAGS = f"WITH {UNTRIMMED_FEATURES_CTE} SELECT id, d_num, sales, lag_28, lag_35 FROM untrimmed"

ADD_ROLLING_MEANS = f"""
WITH {UNTRIMMED_FEATURES_CTE}
SELECT id, d_num, sales, lag_28, lag_35, rolling_mean_7, rolling_mean_28 FROM untrimmed"""

ADD_PRICE_CHANGE = f"WITH {UNTRIMMED_FEATURES_CTE} SELECT id, d_num, sell_price, price_change FROM untrimmed"

DROP_WARMUP = (
    f"{ADD_ROLLING_MEANS} WHERE lag_28 IS NOT NULL AND rolling_mean_28 IS NOT NULL"
)

DROP_PRELAUNCH = f"""
{DAY_NUMBER} WHERE sales IS NOT NULL QUALIFY sum(sales) OVER (PARTITION BY id ORDER BY d_num) > 0"""

HOLDOUT_CUTOFF = f"""
WITH {FEATURES_CTE} SELECT max(d_num) - 27 AS cutoff_day FROM features"""

HOLDOUT_SPLIT = f"""
WITH {FEATURES_CTE}
SELECT id, d_num, sales, d_num >= max(d_num) OVER () - 27 AS is_holdout
FROM features"""

SELECT_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT * EXCLUDE (id, d, date, sales, d_num, wm_yr_wk), sales FROM features"""

ENCODE_CATEGORICALS = (
    f"SELECT * REPLACE ({category_codes_sql(*HIERARCHY_COLUMNS)}) FROM base_forecasts"
)

ADD_SEASONAL_NAIVE = f"WITH {BASELINE_CTE} SELECT * FROM baselined"

DROP_MISSING_BASELINE = f"{ADD_SEASONAL_NAIVE} WHERE snaive IS NOT NULL"

_SUM_MEASURES = """CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales, sum(pred_q5) AS pred_q5,
    sum(pred_q50) AS pred_q50, sum(pred_q95) AS pred_q95,
    CAST(coalesce(sum(snaive), 0) AS BIGINT) AS snaive"""

SUM_BY_DEPARTMENT = f"WITH {BASELINE_CTE} SELECT d_num, dept_id, {_SUM_MEASURES} FROM baselined GROUP BY ALL"

SUM_BY_STORE = f"WITH {BASELINE_CTE} SELECT d_num, store_id, {_SUM_MEASURES} FROM baselined GROUP BY ALL"

STACK_LEVELS = f"WITH {RECONCILED_CTE} SELECT * FROM stacked"

TAG_LEVEL = f"{STACK_LEVELS} WHERE level = 'Item'"

FILTER_LEVELS = f"WITH {RECONCILED_CTE} SELECT * FROM reconciled WHERE level IN ('Store', 'Department')"

FIRST_ENTITIES = f"WITH {EXTRACT_CTE} SELECT * FROM first_items"

KEEP_ENTITIES = f"""
WITH {EXTRACT_CTE} SELECT * FROM reconciled WHERE level = 'Item' AND entity IN (FROM first_items)"""

CAST_MEASURES = f"WITH {RECONCILED_CTE} SELECT {FLOAT_SELECT_LIST} FROM reconciled"

WITHIN_INTERVAL = """
SELECT id, d_num, coalesce(sales BETWEEN pred_q5 AND pred_q95, false) AS covered
FROM base_forecasts"""

RMSE = "SELECT sqrt(avg(pow(sales - pred_q50, 2))) AS rmse FROM base_forecasts"

GAIN_OVER_NAIVE = (
    f"SELECT level, entity, model_rmse, snaive_rmse, gain FROM ({SCORECARD})"
)

INTERVAL_COVERAGE = f"""
WITH {RECONCILED_CTE}
SELECT level, 100 * avg(CAST(sales BETWEEN pred_q5 AND pred_q95 AS INTEGER)) AS coverage_pct
FROM reconciled WHERE sales IS NOT NULL GROUP BY level"""
