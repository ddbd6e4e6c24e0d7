"""DuckDB SQL for the exact results of :mod:`shelfcast.plans.scoring`."""

from shelfcast.plans.inputs_sql import (
    BASELINE_CTE,
    CELLS_CTE,
    CELLS_WITH_FIRST_SALE_CTE,
    FORECAST_START_SUBQUERY,
    PANEL_CTE,
    RECONCILED_CTE,
    stacked_levels_sql,
)

_SCORES_QUERY = """
SELECT level, entity, count(*) AS n_rows, sqrt(avg(pow(sales - pred_q50, 2))) AS model_rmse,
    sqrt(avg(pow(sales - snaive, 2))) AS snaive_rmse, snaive_rmse - model_rmse AS gain,
    100 * avg(CAST(sales BETWEEN pred_q5 AND pred_q95 AS INTEGER)) AS coverage_pct
FROM stacked WHERE sales IS NOT NULL AND snaive IS NOT NULL GROUP BY level, entity"""

SCORECARD = f"WITH {RECONCILED_CTE} {_SCORES_QUERY}"

SCORECARD_FAIR_BASELINE = f"""
WITH {BASELINE_CTE}, stacked AS ({stacked_levels_sql("sum(snaive)")}) {_SCORES_QUERY}"""

_PINBALL_LOSS_SELECT_LIST = """
    avg(greatest(0.05 * (sales - pred_q5), 0.95 * (pred_q5 - sales))) AS loss_q5,
    avg(abs(sales - pred_q50) / 2) AS loss_q50,
    avg(greatest(0.95 * (sales - pred_q95), 0.05 * (pred_q95 - sales))) AS loss_q95"""

PINBALL_LOSS = f"""
SELECT store_id, dept_id, count(*) AS n_rows, {_PINBALL_LOSS_SELECT_LIST},
    (loss_q5 + loss_q50 + loss_q95) / 3 AS mean_loss
FROM base_forecasts WHERE sales IS NOT NULL GROUP BY store_id, dept_id"""

QUANTILE_CALIBRATION = """
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY pred_q50, id, d_num) - 1 AS place, count(*) OVER () AS n
    FROM base_forecasts WHERE sales IS NOT NULL
)
SELECT CAST(10 * place // n + 1 AS INTEGER) AS decile, count(*) AS n_rows,
    avg(pred_q50) AS mean_forecast, avg(sales) AS mean_sales,
    avg(CAST(sales < pred_q5 AS INTEGER)) AS below_q5,
    avg(CAST(sales <= pred_q50 AS INTEGER)) AS at_most_q50,
    avg(CAST(sales > pred_q95 AS INTEGER)) AS above_q95,
    avg(CAST(sales BETWEEN pred_q5 AND pred_q95 AS INTEGER)) AS covered
FROM ranked GROUP BY decile"""

WORST_SERIES = f"""
WITH {BASELINE_CTE},
errors AS (
    SELECT store_id, id, count(*) AS n_days, sum(pow(sales - pred_q50, 2)) AS model_sse,
        sum(pow(sales - snaive, 2)) AS snaive_sse, model_sse - snaive_sse AS excess
    FROM baselined WHERE sales IS NOT NULL AND snaive IS NOT NULL GROUP BY store_id, id
)
SELECT store_id,
    CAST(row_number() OVER (PARTITION BY store_id ORDER BY excess DESC, id) AS INTEGER) AS rank_no,
    * EXCLUDE (store_id)
FROM errors WHERE excess > 0 QUALIFY rank_no <= 10"""

_SCALES_CTE = f"""{CELLS_WITH_FIRST_SALE_CTE},
changes AS (
    SELECT id, sales - lag(sales) OVER (PARTITION BY id ORDER BY d_num) AS change
    FROM dated_cells WHERE d_num >= first_sale AND d_num < {FORECAST_START_SUBQUERY}
),
scales AS (
    SELECT id, avg(pow(change, 2)) AS squared, avg(abs(change)) AS plain FROM changes GROUP BY id
)"""

RMSSE_BY_SERIES = f"""
WITH {_SCALES_CTE}
SELECT id, count(*) AS n_days, sqrt(avg(pow(sales - pred_q50, 2))) AS rmse, squared AS scale,
    rmse / nullif(sqrt(squared), 0) AS rmsse
FROM base_forecasts LEFT JOIN scales USING (id) WHERE sales IS NOT NULL GROUP BY id, squared"""

SCALED_PINBALL_BY_STORE = f"""
WITH {_SCALES_CTE},
losses AS (SELECT id, store_id, {_PINBALL_LOSS_SELECT_LIST} FROM base_forecasts WHERE sales IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS n_series, avg(loss_q5 / plain) AS spl_q5,
    avg(loss_q50 / plain) AS spl_q50, avg(loss_q95 / plain) AS spl_q95
FROM losses JOIN scales USING (id) WHERE plain > 0 GROUP BY store_id"""

WRMSSE_BY_LEVEL = f"""
WITH {PANEL_CTE},
members AS (
    SELECT id, unnest(['Series', 'Department', 'Store', 'Total']) AS level,
        unnest([id, dept_id, store_id, 'Total']) AS entity
    FROM wide_sales SEMI JOIN base_forecasts USING (id)
),
history AS (
    SELECT level, entity, d_num, coalesce(sum(sales), 0) AS units,
        sum(sales * sell_price) FILTER (d_num >= {FORECAST_START_SUBQUERY} - 28) AS revenue
    FROM panel JOIN members USING (id) WHERE d_num < {FORECAST_START_SUBQUERY}
    GROUP BY level, entity, d_num
),
changes AS (
    SELECT *, if(sum(units) OVER w > units, units - lag(units) OVER w, NULL) AS change
    FROM history WINDOW w AS (PARTITION BY level, entity ORDER BY d_num)
),
scales AS (
    SELECT level, entity, avg(pow(change, 2)) AS scale, coalesce(sum(revenue), 0) AS weight
    FROM changes GROUP BY ALL
),
daily_errors AS (
    SELECT level, entity, sum(sales - pred_q50) AS miss
    FROM base_forecasts JOIN members USING (id) WHERE sales IS NOT NULL
    GROUP BY level, entity, d_num
),
errors AS (SELECT level, entity, avg(miss * miss) AS mse FROM daily_errors GROUP BY ALL)
SELECT level, count(*) AS n_entities,
    sum(weight * sqrt(mse / scale)) / nullif(sum(weight), 0) AS wrmsse
FROM scales JOIN errors USING (level, entity) WHERE scale > 0 GROUP BY level"""

ERROR_BY_HORIZON = f"""
WITH {CELLS_CTE},
paired AS (
    SELECT f.cat_id, f.d_num - {FORECAST_START_SUBQUERY} + 1 AS horizon, pred_q50 - f.sales AS miss,
        c.sales - f.sales AS baseline_miss
    FROM base_forecasts f JOIN cells c ON c.id = f.id AND c.d_num = f.d_num - 28
)
SELECT cat_id, horizon, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, sqrt(avg(pow(baseline_miss, 2))) AS baseline_rmse
FROM paired WHERE baseline_miss IS NOT NULL GROUP BY ALL"""

ROLLING_ORIGIN_BASELINES = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
origins AS (
    SELECT id, d_num AS origin_day, sales AS last_value,
        avg(sales) OVER (PARTITION BY id ORDER BY d_num ROWS 27 PRECEDING) AS recent_mean
    FROM dated_cells
    QUALIFY d_num >= first_sale AND max(d_num) OVER () - d_num IN (28, 56, 84, 112, 140, 168)
),
misses AS (
    SELECT origin_day, t.store_id, unnest(['naive', 'seasonal_naive', 'mean_28']) AS baseline,
        t.sales - unnest([last_value, s.sales, recent_mean]) AS miss
    FROM origins o
    JOIN cells t ON t.id = o.id AND t.d_num - origin_day BETWEEN 1 AND 28
    LEFT JOIN cells s ON s.id = o.id AND s.d_num = t.d_num - 7 * ((t.d_num - origin_day + 6) // 7)
)
SELECT origin_day, baseline, store_id, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae
FROM misses WHERE miss IS NOT NULL GROUP BY ALL"""

_HOLDOUT_SPLIT_CTE = f"""{CELLS_WITH_FIRST_SALE_CTE},
split AS (SELECT *, d_num > max(d_num) OVER () - 28 AS is_holdout FROM dated_cells)"""

_HOLDOUT_RMSE_SUBQUERY = """(
    SELECT sqrt(avg(pow(sales - forecast, 2))) FROM split s WHERE s.id = fitted.id AND is_holdout
) AS holdout_rmse"""

SMOOTHING_BASELINE = f"""
WITH {_HOLDOUT_SPLIT_CTE},
training AS (
    SELECT id, list([CAST(sales AS DOUBLE), 0] ORDER BY d_num) AS steps,
        unnest(CAST([0.05, 0.1, 0.2, 0.3, 0.5] AS DOUBLE[])) AS alpha
    FROM split WHERE NOT is_holdout AND d_num >= first_sale AND sales IS NOT NULL GROUP BY id
),
folded AS (
    SELECT id, alpha, list_reduce(
        steps, lambda s, y: [alpha * y[1] + (1 - alpha) * s[1], s[2] + pow(y[1] - s[1], 2)]
    ) AS state
    FROM training
),
near_best AS (
    SELECT id, alpha, state[2] AS train_sse, state[1] AS forecast FROM folded
    QUALIFY train_sse <= 1.000000001 * min(train_sse) OVER (PARTITION BY id)
),
fitted AS (SELECT * FROM near_best QUALIFY alpha = min(alpha) OVER (PARTITION BY id))
SELECT *, {_HOLDOUT_RMSE_SUBQUERY} FROM fitted"""

# Exponential smoothing as a weighted sum: a sale's weight decays by 10% for each later sale.
CROSTON_BASELINE = f"""
WITH {_HOLDOUT_SPLIT_CTE},
weighted AS (
    SELECT id, sales, coalesce(d_num - lag(d_num) OVER w, 1) AS gap,
        if(row_number() OVER w = 1, 1, 0.1)
            * pow(0.9, count(*) OVER (PARTITION BY id) - row_number() OVER w) AS weight
    FROM split WHERE NOT is_holdout AND sales > 0 WINDOW w AS (PARTITION BY id ORDER BY d_num)
),
fitted AS (
    SELECT id, CAST(count(*) AS INTEGER) AS n_sales, sum(weight * sales) AS sale_size,
        sum(weight * gap) AS sale_gap, sale_size / sale_gap AS forecast
    FROM weighted GROUP BY id
)
SELECT *, {_HOLDOUT_RMSE_SUBQUERY} FROM fitted"""

GAIN_SIGNIFICANCE = f"""
WITH {BASELINE_CTE},
daily AS (
    SELECT level, entity, d_num,
        avg((sales - snaive) * (sales - snaive) - (sales - pred_q50) * (sales - pred_q50)) AS gain
    FROM ({stacked_levels_sql("sum(snaive)")})
    WHERE sales IS NOT NULL AND snaive IS NOT NULL GROUP BY ALL
),
centred AS (
    SELECT *, gain - avg(gain) OVER w AS surprise, row_number() OVER (w ORDER BY d_num) AS n
    FROM daily WINDOW w AS (PARTITION BY level, entity)
),
spreads AS (
    SELECT level, entity, sum((1 - abs(a.n - b.n) / 7) * a.surprise * b.surprise) AS spread
    FROM centred a JOIN centred b USING (level, entity) WHERE abs(a.n - b.n) < 7 GROUP BY ALL
)
SELECT level, entity, count(*) AS n_days, avg(gain) AS mean_gain,
    CASE WHEN min(gain) < max(gain) THEN sum(gain) / sqrt(max(spread)) END AS statistic,
    if(n_days < 7, 4.813 * sqrt(7 / n_days),
        1.96 + 2.9694 * 7 / n_days + 0.416 * (7 / n_days) ^ 2 - 0.5324 * (7 / n_days) ^ 3
    ) AS critical_value,
    if(abs(statistic) > critical_value, if(statistic > 0, 'model', 'baseline'), 'undecided')
        AS winner
FROM daily JOIN spreads USING (level, entity) GROUP BY level, entity"""
