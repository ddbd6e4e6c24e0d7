"""DuckDB SQL for the results of :mod:`shelfcast.plans.updating`, with each feed as one batch."""

from shelfcast.plans.inputs_sql import (
    BY_LEVEL_CTE,
    CELLS_CTE,
    FEATURES_CTE,
    PRICES_CTE,
    panel_sql,
    trimmed_features_sql,
    untrimmed_features_sql,
)

_LATEST_REPORTS = """
usable AS (
    SELECT DISTINCT report_id, sent_at, id, store_id, item_id, dept_id, d, date, wm_yr_wk, sales,
        TRY_CAST(substr(d, 3) AS INTEGER) AS d_num,
        CAST(make_timestamp(epoch_us(sent_at)) AS DATE) >= date + 2 AS is_late
    FROM sales_feed JOIN wide_sales USING (store_id, item_id) JOIN retail_calendar USING (d)
    WHERE sales >= 0
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY id, d) AS n_reports FROM usable
    QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY sent_at DESC, report_id DESC) = 1
)"""

_MERGED = f"""{_LATEST_REPORTS},
grid AS (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, CAST(unnest(generate_series(
        1, greatest((SELECT max(d_num) FROM cells), (SELECT max(d_num) FROM winners))
    )) AS INTEGER) AS d_num
    FROM wide_sales
),
merged AS (
    SELECT g.*, 'd_' || d_num AS d,
        CASE WHEN w.d IS NOT NULL THEN 'feed' WHEN c.d IS NOT NULL THEN 'history' ELSE 'filled' END
            AS came_from,
        CASE came_from WHEN 'feed' THEN w.sales WHEN 'history' THEN c.sales ELSE 0 END AS sales
    FROM grid g LEFT JOIN cells c USING (id, d_num) LEFT JOIN winners w USING (id, d_num)
)"""

_CURRENT_PRICES = f"""{PRICES_CTE},
changes AS (
    SELECT * FROM price_feed SEMI JOIN retail_calendar USING (wm_yr_wk)
    WHERE item_id IS NOT NULL
        AND (kind = 'withdraw' OR kind = 'set' AND sell_price > 0 AND NOT isnan(sell_price))
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY sent_at DESC, change_id DESC
    ) = 1
),
current_prices AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, change_id FROM changes WHERE kind = 'set'
    UNION ALL
    SELECT *, NULL FROM prices ANTI JOIN changes USING (store_id, item_id, wm_yr_wk)
)"""

UPSERT_DAILY_SALES = (
    f"WITH {CELLS_CTE}, {_MERGED} SELECT id, d_num, sales, came_from FROM merged"
)

UPSERT_PRICES = f"WITH {_CURRENT_PRICES} SELECT * FROM current_prices"

REFRESH_FEATURES = f"""
WITH {FEATURES_CTE}, {_MERGED},
new_panel AS ({panel_sql("merged")}),
new_untrimmed AS ({untrimmed_features_sql("new_panel")}),
new_features AS ({trimmed_features_sql("new_untrimmed")})
SELECT id, d_num,
    CASE WHEN b.d IS NULL THEN 'insert' WHEN a.d IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    a.sales, a.lag_28, a.lag_35, a.rolling_mean_7, a.rolling_mean_28, a.price_change
FROM new_features a FULL JOIN features b USING (id, d_num)
WHERE a.d IS NULL OR b.d IS NULL OR 1e-9 < greatest(
    abs(a.sales - b.sales), abs(a.lag_28 - b.lag_28), abs(a.lag_35 - b.lag_35),
    abs(a.rolling_mean_7 - b.rolling_mean_7), abs(a.rolling_mean_28 - b.rolling_mean_28)
)"""

SALES_AS_FIRST_KNOWN = f"""
WITH {_LATEST_REPORTS},
figures AS (
    SELECT store_id, d, last(sales ORDER BY sent_at, report_id) AS settled,
        last(sales ORDER BY sent_at, report_id) FILTER (NOT is_late) AS early
    FROM usable GROUP BY store_id, d, id
)
SELECT store_id, d, count(*) AS n_series, CAST(coalesce(sum(early), 0) AS BIGINT) AS early_units,
    CAST(sum(settled) AS BIGINT) AS final_units, count(*) - count(early) AS late_series,
    count(*) FILTER (early <> settled) AS revised_series
FROM figures GROUP BY ALL"""

STREAM_SALES_INGEST = (
    f"WITH {_LATEST_REPORTS} SELECT id, d_num, sales, report_id, n_reports FROM winners"
)

STREAM_HIERARCHY_TOTALS = f"""
WITH {_LATEST_REPORTS}
SELECT level, entity, d_num, CAST(sum(sales) AS BIGINT) AS units, count(*) AS n_series
FROM winners UNPIVOT (entity FOR level IN (store_id AS 'Store', dept_id AS 'Department'))
GROUP BY ALL"""

STREAM_LAG_FEATURES = f"""
WITH {CELLS_CTE}, {_MERGED},
recent AS (
    SELECT id, last_day, last_day - d_num AS age, CAST(sales AS DOUBLE) AS units
    FROM merged JOIN (SELECT id, max(d_num) AS last_day FROM winners GROUP BY id) USING (id)
    WHERE age BETWEEN 0 AND 27
)
SELECT id, last_day + 28 AS d_num,
    max(units) FILTER (age = 0) AS lag_28, max(units) FILTER (age = 7) AS lag_35,
    if(count(units) FILTER (age < 7) = 7, avg(units) FILTER (age < 7), NULL) AS rolling_mean_7,
    if(count(units) = 28, avg(units), NULL) AS rolling_mean_28
FROM recent GROUP BY id, last_day"""

STREAM_FEED_HEALTH = f"""
WITH {_LATEST_REPORTS}
SELECT f.store_id, CAST(make_timestamp(epoch_us(f.sent_at)) AS DATE) AS sent_date,
    count(*) AS n_deliveries, count(DISTINCT report_id) AS n_reports,
    count(DISTINCT report_id) FILTER (id IS NULL) AS n_unusable,
    count(DISTINCT report_id) FILTER (is_late) AS n_late
FROM sales_feed f LEFT JOIN usable USING (report_id) GROUP BY ALL"""

STREAM_SCORECARD = f"""
WITH {BY_LEVEL_CTE},
days AS (
    SELECT level, entity, d_num, coalesce(sum(sales), 0) AS units,
        sum(pred_q5) AS low, sum(pred_q50) AS centre, sum(pred_q95) AS high
    FROM by_level GROUP BY ALL
)
SELECT level, entity, count(*) AS n_days, max(d_num) AS last_day,
    sqrt(avg(pow(units - centre, 2))) AS model_rmse,
    100 * avg(CAST(units BETWEEN low AND high AS INTEGER)) AS coverage_pct
FROM days GROUP BY ALL"""

STREAM_WEEKLY_REVENUE = f"""
WITH {_LATEST_REPORTS}, {_CURRENT_PRICES}
SELECT store_id, wm_yr_wk, CAST(sum(sales) AS BIGINT) AS units,
    coalesce(sum(sales * sell_price), 0) AS revenue,
    CAST(coalesce(sum(sales) FILTER (sell_price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM winners LEFT JOIN current_prices USING (store_id, item_id, wm_yr_wk) GROUP BY ALL"""
