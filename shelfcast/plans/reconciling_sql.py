"""DuckDB reference SQL for the exact results of :mod:`shelfcast.plans.reconciling`."""

from shelfcast.plans.inputs_sql import (
    BY_LEVEL_CTE,
    CELLS_CTE,
    FORECAST_START_SUBQUERY,
    RECONCILED_CTE,
)

RECONCILE_BOTTOM_UP = f"WITH {RECONCILED_CTE} SELECT * FROM reconciled"

RECONCILE_ALL_LEVELS = """
WITH places AS (
    SELECT *, unnest(['all', 'state', 'store']) AS place_level,
        unnest(['all', state_id, store_id]) AS place
    FROM base_forecasts
),
products AS (
    SELECT *, unnest(['all', 'category', 'department', 'item']) AS product_level,
        unnest(['all', cat_id, dept_id, item_id]) AS product
    FROM places
)
SELECT place_level, place, product_level, product, d_num, count(*) AS n_series,
    CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales,
    sum(pred_q5) AS pred_q5, sum(pred_q50) AS pred_q50, sum(pred_q95) AS pred_q95
FROM products GROUP BY ALL"""

RECONCILE_TOP_DOWN = f"""
WITH {CELLS_CTE},
recent AS (
    SELECT id, sum(sales) AS units FROM cells
    WHERE {FORECAST_START_SUBQUERY} - d_num BETWEEN 1 AND 28 GROUP BY id
)
SELECT id, d_num, store_id, CAST(coalesce(units, 0) AS BIGINT) AS recent_units,
    if(sum(units) OVER w > 0, recent_units / sum(units) OVER w, 1 / count(*) OVER w) AS sales_share,
    sales_share * sum(pred_q50) OVER w AS forecast
FROM base_forecasts LEFT JOIN recent USING (id)
WINDOW w AS (PARTITION BY store_id, d_num)"""

_TARGETS_CTE = f"""{CELLS_CTE},
targeted AS (
    SELECT f.id, f.d_num, f.store_id, f.dept_id, pred_q50, coalesce(c.sales, 0) AS target
    FROM base_forecasts f LEFT JOIN cells c ON c.id = f.id AND c.d_num = f.d_num - 28
)"""

RECONCILE_PROPORTIONAL = f"""
WITH RECURSIVE {_TARGETS_CTE},
scaled AS (
    SELECT 0 AS step, id, d_num, store_id, dept_id, target, greatest(pred_q50, 0.01) AS forecast
    FROM targeted
    UNION ALL
    SELECT step + 1, id, d_num, store_id, dept_id, target,
        forecast * coalesce(sum(target) OVER w / nullif(sum(forecast) OVER w, 0), 1)
    FROM scaled WHERE step < 20
    WINDOW w AS (PARTITION BY d_num, if(step % 2 = 0, dept_id, store_id))
)
SELECT id, d_num, store_id, dept_id, forecast FROM scaled WHERE step = 20"""

# Solve by row-level gradient descent; each iteration at least halves the error.
RECONCILE_LEAST_SQUARES = f"""
WITH RECURSIVE {_TARGETS_CTE},
descent AS (
    SELECT 0 AS step, *, pred_q50 AS forecast FROM targeted
    UNION ALL
    SELECT step + 1, id, d_num, store_id, dept_id, pred_q50, target,
        forecast - (
            forecast - pred_q50 + avg(forecast - target) OVER (PARTITION BY d_num, store_id)
                + avg(forecast - target) OVER (PARTITION BY d_num, dept_id)
        ) / 2
    FROM descent WHERE step < 50
)
SELECT id, d_num, store_id, dept_id, forecast FROM descent WHERE step = 50"""

AGGREGATE_INTERVALS = f"""
WITH {BY_LEVEL_CTE}
SELECT level, entity, d_num, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales,
    sum(pred_q50) AS centre, sum(pred_q5) AS summed_low, sum(pred_q95) AS summed_high,
    centre - sqrt(sum(pow(greatest(pred_q50 - pred_q5, 0), 2))) AS pooled_low,
    centre + sqrt(sum(pow(greatest(pred_q95 - pred_q50, 0), 2))) AS pooled_high
FROM by_level GROUP BY level, entity, d_num"""

CONFORMAL_INTERVALS = f"""
WITH shifts AS (
    SELECT store_id,
        list(sales - pred_q5 ORDER BY sales - pred_q5)[(count(*) + 1) // 20] AS low,
        list(sales - pred_q95 ORDER BY sales - pred_q95 DESC)[(count(*) + 1) // 20] AS high
    FROM base_forecasts WHERE d_num < {FORECAST_START_SUBQUERY} + 14 AND sales IS NOT NULL
    GROUP BY store_id
)
SELECT id, d_num, store_id, pred_q5 + coalesce(low, 0) AS low_bound,
    pred_q95 + coalesce(high, 0) AS high_bound, sales BETWEEN low_bound AND high_bound AS covered
FROM base_forecasts LEFT JOIN shifts USING (store_id)
WHERE d_num >= {FORECAST_START_SUBQUERY} + 14"""

REPAIR_QUANTILES = """
SELECT id, d_num, greatest(ordered[1], 0) AS pred_q5, greatest(ordered[2], 0) AS pred_q50,
    greatest(ordered[3], 0) AS pred_q95, ordered <> given AS was_crossed,
    ordered[1] < 0 AS was_negative
FROM (
    SELECT id, d_num, [pred_q5, pred_q50, pred_q95] AS given, list_sort(given) AS ordered
    FROM base_forecasts
)"""

_RECENT_MEAN_CTE = f"""{CELLS_CTE},
recent AS (SELECT * FROM cells WHERE {FORECAST_START_SUBQUERY} - d_num BETWEEN 1 AND 56),
levelled AS (
    SELECT f.*, coalesce(mean, pred_q50) AS level, d_num - {FORECAST_START_SUBQUERY} AS ahead
    FROM base_forecasts f
    LEFT JOIN (SELECT id, avg(sales) AS mean FROM recent GROUP BY id) USING (id)
)"""

BLEND_FORECASTS = f"""
WITH {_RECENT_MEAN_CTE},
slopes AS (
    SELECT store_id, dept_id,
        sum((pred_q50 - level) * (sales - level)) / nullif(sum(pow(pred_q50 - level, 2)), 0)
            AS slope
    FROM levelled WHERE ahead < 14 AND sales IS NOT NULL GROUP BY ALL
)
SELECT id, d_num, sales, greatest(least(coalesce(slope, 1), 1), 0) AS weight,
    weight * pred_q50 + (1 - weight) * level AS forecast
FROM levelled LEFT JOIN slopes USING (store_id, dept_id) WHERE ahead >= 14"""

# Also solved by gradient descent, grouping each series by week and by full horizon.
RECONCILE_TEMPORAL = f"""
WITH RECURSIVE {_RECENT_MEAN_CTE},
descent AS (
    SELECT 0 AS step, f.id, f.d_num, ahead // 7 + 1 AS week_no, f.sales, pred_q50, level,
        coalesce(r.sales, level) AS earlier, pred_q50 AS forecast
    FROM levelled f LEFT JOIN recent r ON r.id = f.id AND r.d_num = f.d_num - 28
    UNION ALL
    SELECT step + 1, id, d_num, week_no, sales, pred_q50, level, earlier,
        forecast - (
            forecast - pred_q50 + avg(forecast - earlier) OVER (PARTITION BY id, week_no)
                + avg(forecast - level) OVER (PARTITION BY id)
        ) / 2
    FROM descent WHERE step < 50
)
SELECT id, d_num, week_no, sales, forecast,
    sum(forecast) OVER (PARTITION BY id, week_no) AS week_forecast,
    sum(forecast) OVER (PARTITION BY id) AS horizon_forecast
FROM descent WHERE step = 50"""
