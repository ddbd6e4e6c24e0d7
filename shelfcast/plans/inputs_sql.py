"""DuckDB common table expressions (CTEs) for the inputs shared by multiple queries."""

CELLS_CTE = """
cells AS (
    SELECT *, CAST(substr(d, 3) AS INTEGER) AS d_num
    FROM wide_sales UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$')))
)"""

CELLS_WITH_FIRST_SALE_CTE = f"""{CELLS_CTE},
dated_cells AS (
    SELECT *, min(d_num) FILTER (sales > 0) OVER (PARTITION BY id) AS first_sale FROM cells
)"""

PRICES_CTE = """
prices AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(sell_price) THEN sell_price END AS sell_price)
    FROM sell_prices
)"""


def panel_sql(sales_table: str) -> str:
    """Return SQL that left-joins daily sales to the calendar and prices."""
    return f"""
    SELECT c.* EXCLUDE (d_num), k.* EXCLUDE (d), p.sell_price, c.d_num
    FROM {sales_table} c
    LEFT JOIN retail_calendar k ON k.d = c.d
    LEFT JOIN prices p
        ON p.store_id = c.store_id AND p.item_id = c.item_id AND p.wm_yr_wk = k.wm_yr_wk"""


def untrimmed_features_sql(panel_table: str) -> str:
    """Return SQL that adds lag, rolling mean and price change features to a panel."""
    return f"""
    SELECT * EXCLUDE (known_price),
        CASE WHEN count(lag_28) OVER short = 7 THEN avg(lag_28) OVER short END AS rolling_mean_7,
        CASE WHEN count(lag_28) OVER long = 28 THEN avg(lag_28) OVER long END AS rolling_mean_28,
        known_price / nullif(lag(known_price) OVER long, 0) - 1 AS price_change
    FROM (
        SELECT *, CAST(lag(sales, 28) OVER w AS DOUBLE) AS lag_28,
            CAST(lag(sales, 35) OVER w AS DOUBLE) AS lag_35,
            last_value(sell_price IGNORE NULLS) OVER w AS known_price
        FROM {panel_table} WINDOW w AS (PARTITION BY id ORDER BY d_num)
    )
    WINDOW short AS (PARTITION BY id ORDER BY d_num ROWS 6 PRECEDING),
        long AS (PARTITION BY id ORDER BY d_num ROWS 27 PRECEDING)"""


def trimmed_features_sql(features_table: str) -> str:
    """Return SQL that filters out warm-up, incomplete and pre-launch feature rows."""
    return f"""
    SELECT * FROM {features_table}
    WHERE lag_28 IS NOT NULL AND rolling_mean_28 IS NOT NULL AND sales IS NOT NULL
    QUALIFY sum(sales) OVER (PARTITION BY id ORDER BY d_num) > 0"""


PANEL_CTE = f"{CELLS_CTE}, {PRICES_CTE}, panel AS ({panel_sql('cells')})"

UNTRIMMED_FEATURES_CTE = (
    f"{PANEL_CTE}, untrimmed AS ({untrimmed_features_sql('panel')})"
)

FEATURES_CTE = (
    f"{UNTRIMMED_FEATURES_CTE}, features AS ({trimmed_features_sql('untrimmed')})"
)

BASELINE_CTE = """
baselined AS (
    SELECT *, lag(sales, 7) OVER (PARTITION BY id ORDER BY d_num) AS snaive FROM base_forecasts
)"""


def stacked_levels_sql(baseline_agg: str) -> str:
    """Return SQL that unions the item, department and store levels.

    ``baseline_agg`` is the aggregate expression for the department and store baselines.
    """
    sums = f"coalesce(sum(sales), 0), sum(pred_q5), sum(pred_q50), sum(pred_q95), {baseline_agg}"
    return f"""
    SELECT 'Item' AS level, item_id AS entity, store_id, d_num, CAST(sales AS DOUBLE) AS sales,
        pred_q5, pred_q50, pred_q95, CAST(snaive AS DOUBLE) AS snaive
    FROM baselined
    UNION ALL
    SELECT 'Department', dept_id, NULL, d_num, {sums} FROM baselined GROUP BY dept_id, d_num
    UNION ALL
    SELECT 'Store', store_id, store_id, d_num, {sums} FROM baselined GROUP BY store_id, d_num"""


RECONCILED_CTE = f"""{BASELINE_CTE},
stacked AS ({stacked_levels_sql("coalesce(sum(snaive), 0)")}),
reconciled AS (SELECT * FROM stacked WHERE snaive IS NOT NULL)"""

FLOAT_SELECT_LIST = """level, entity, store_id, d_num, CAST(sales AS FLOAT) AS sales,
    CAST(pred_q5 AS FLOAT) AS pred_q5, CAST(pred_q50 AS FLOAT) AS pred_q50,
    CAST(pred_q95 AS FLOAT) AS pred_q95, CAST(snaive AS FLOAT) AS snaive"""

EXTRACT_CTE = f"""{RECONCILED_CTE},
first_items AS (
    SELECT entity FROM reconciled WHERE level = 'Item'
    GROUP BY entity ORDER BY min(store_id), entity LIMIT 200
),
extracted AS (
    SELECT {FLOAT_SELECT_LIST} FROM reconciled WHERE level <> 'Item' OR entity IN (FROM first_items)
)"""

BY_LEVEL_CTE = """
by_level AS (
    SELECT 'Department' AS level, dept_id AS entity, * FROM base_forecasts
    UNION ALL
    SELECT 'Store', store_id, * FROM base_forecasts
)"""

FORECAST_START_SUBQUERY = "(SELECT min(d_num) FROM base_forecasts)"
