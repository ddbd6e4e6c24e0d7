"""DuckDB reference queries for :mod:`shelfcast.plans.featuring`."""

from shelfcast.plans.inputs_sql import (
    CELLS_CTE,
    FEATURES_CTE,
    PRICES_CTE,
    panel_sql,
    untrimmed_features_sql,
)

HIERARCHY_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")


def category_codes_sql(*columns: str) -> str:
    """Build SELECT expressions that replace each column with its category code."""
    return ", ".join(
        f"CAST(if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)"
        f" AS INTEGER) AS {name}"
        for name in columns
    )


CATEGORY_CODES = f"""
WITH {FEATURES_CTE}
SELECT column_name, category,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS code,
    count(*) AS n_rows, count(*) FILTER (d_num < last_day - 27) AS n_train_rows
FROM (SELECT *, max(d_num) OVER () AS last_day FROM features WHERE state_id = 'CA')
UNPIVOT (category FOR column_name IN ({", ".join(HIERARCHY_COLUMNS + EVENT_COLUMNS)}, weekday))
GROUP BY column_name, category"""

FEATURE_MATRIX = f"""
WITH {FEATURES_CTE}
SELECT id, d_num, d_num >= max(d_num) OVER () - 27 AS is_holdout, sales AS label,
    {category_codes_sql(*HIERARCHY_COLUMNS, "weekday")}, wday, month, year, {category_codes_sql(*EVENT_COLUMNS)},
    snap_ca, snap_tx, snap_wi, sell_price, lag_28, lag_35, rolling_mean_7, rolling_mean_28,
    price_change
FROM features WHERE state_id = 'CA'"""

SPLIT_SIZES = f"""
WITH {FEATURES_CTE}
SELECT max(cutoff) AS cutoff_day,
    count(*) FILTER (d_num < cutoff) AS train_rows,
    count(*) FILTER (d_num >= cutoff) AS holdout_rows,
    count(DISTINCT id) FILTER (d_num < cutoff) AS train_series,
    count(DISTINCT id) FILTER (d_num >= cutoff) AS holdout_series,
    count(DISTINCT id) - train_series AS unseen_series
FROM (SELECT *, max(d_num) OVER () - 27 AS cutoff FROM features WHERE state_id = 'CA')"""

TARGET_ENCODING = f"""
WITH {FEATURES_CTE},
known AS (SELECT *, if(d_num < max(d_num) OVER () - 27, sales, NULL) AS train_sales FROM features)
SELECT column_name, category, count(train_sales) AS n_train_rows,
    coalesce(avg(train_sales), (SELECT avg(train_sales) FROM known)) AS encoding
FROM known UNPIVOT (category FOR column_name IN (item_id, dept_id, store_id))
GROUP BY column_name, category"""

FUTURE_FEATURES = f"""
WITH {CELLS_CTE}, {PRICES_CTE},
history_end AS (SELECT max(d_num) FROM cells),
extended AS (
    SELECT * FROM cells
    UNION ALL
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, 'd_' || n, NULL, CAST(n AS INTEGER)
    FROM (SELECT *, (FROM history_end) + unnest(range(1, 29)) AS n FROM wide_sales)
),
panel AS ({panel_sql("extended")}),
untrimmed AS ({untrimmed_features_sql("panel")})
SELECT * EXCLUDE (sales) FROM untrimmed
WHERE d_num > (FROM history_end) AND id IN (SELECT id FROM cells WHERE sales > 0)"""

HIERARCHY_LAG_FEATURES = f"""
WITH {CELLS_CTE}
SELECT id, c.d_num + 28 AS d_num, CAST(sales AS DOUBLE) AS lag_28,
    avg(sales) OVER (PARTITION BY item_id, d) AS item_mean,
    avg(sales) OVER (PARTITION BY store_id, dept_id, d) AS store_dept_mean,
    sales / nullif(sum(sales) OVER (PARTITION BY store_id, d), 0) AS store_share
FROM cells c WHERE c.d_num + 28 <= (SELECT max(d_num) FROM cells)"""

RELATIVE_PRICE_FEATURES = f"""
WITH {PRICES_CTE},
used AS (
    SELECT id, store_id, item_id, dept_id, wm_yr_wk, sell_price,
        row_number() OVER (PARTITION BY id ORDER BY wm_yr_wk)
            - row_number() OVER (PARTITION BY id, sell_price ORDER BY wm_yr_wk) AS run
    FROM prices JOIN wide_sales USING (store_id, item_id) WHERE sell_price > 0
)
SELECT id, wm_yr_wk, sell_price,
    sell_price / max(sell_price) OVER (PARTITION BY id ORDER BY wm_yr_wk) AS vs_peak,
    sell_price / avg(sell_price) OVER (PARTITION BY store_id, dept_id, wm_yr_wk) AS vs_department,
    sell_price / avg(sell_price) OVER (PARTITION BY item_id, wm_yr_wk) AS vs_item,
    CAST(row_number() OVER (PARTITION BY id, sell_price, run ORDER BY wm_yr_wk) AS INTEGER)
        AS weeks_at_price
FROM used"""

FEATURE_DRIFT = f"""
WITH {FEATURES_CTE},
stacked AS (
    SELECT store_id, d_num >= (SELECT max(d_num) - 27 FROM features) AS held_out,
        unnest(['sell_price', 'lag_28', 'rolling_mean_28']) AS feature,
        unnest([sell_price, lag_28, rolling_mean_28]) AS x
    FROM features
),
steps AS (
    SELECT store_id, feature, round(32 * log2(if(x < 1 / 1024, 1 / 1024, x))) AS step,
        count(*) FILTER (NOT held_out) AS train, count(*) FILTER (held_out) AS holdout
    FROM stacked GROUP BY ALL
),
banded AS (
    SELECT *, 10 * (2 * sum(train) OVER (w ORDER BY step) - train)
        // nullif(2 * sum(train) OVER w, 0) AS tenth
    FROM steps WINDOW w AS (PARTITION BY store_id, feature, step IS NULL)
),
counts AS (
    SELECT store_id, feature, if(step IS NULL, NULL, coalesce(tenth, 10)) AS band,
        sum(train) AS train, sum(holdout) AS holdout
    FROM banded GROUP BY ALL
),
shares AS (
    SELECT *, (train + 0.5) / sum(train + 0.5) OVER w AS p,
        (holdout + 0.5) / sum(holdout + 0.5) OVER w AS q
    FROM counts WINDOW w AS (PARTITION BY store_id, feature)
)
SELECT store_id, feature, CAST(sum(train) AS BIGINT) AS train_rows,
    CAST(sum(holdout) AS BIGINT) AS holdout_rows, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY store_id, feature HAVING train_rows > 0 AND holdout_rows > 0"""
