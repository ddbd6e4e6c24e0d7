"""DuckDB reference queries for :mod:`shelfcast.plans.browsing`."""

from shelfcast.plans.inputs_sql import EXTRACT_CTE, RECONCILED_CTE

BUILD_EXTRACT = f"WITH {EXTRACT_CTE} SELECT * FROM extracted"

LIST_ENTITIES = f"""
WITH {RECONCILED_CTE}
SELECT level, entity, count(*) AS n_rows, min(d_num) AS first_day, max(d_num) AS last_day
FROM reconciled GROUP BY ALL"""

ENTITY_SERIES = f"""
WITH {EXTRACT_CTE}
SELECT level, entity, CAST(row_number() OVER w AS INTEGER) AS row_no, * EXCLUDE (level, entity)
FROM extracted WINDOW w AS (PARTITION BY level, entity ORDER BY d_num, store_id)
QUALIFY entity = min(entity) OVER (PARTITION BY level)"""

FORECAST_BANDS = f"""
WITH {RECONCILED_CTE},
lines AS (
    SELECT level, entity, list(COLUMNS(* EXCLUDE (level, entity)) ORDER BY d_num, store_id)
    FROM reconciled GROUP BY level, entity
),
traces AS (
    SELECT level, entity, unnest(['actual', 'median', 'snaive', 'band']) AS trace,
        unnest([d_num, d_num, d_num, d_num || list_reverse(d_num)]) AS xs,
        unnest([sales, pred_q50, snaive, pred_q95 || list_reverse(pred_q5)]) AS ys
    FROM lines
)
SELECT level, entity, trace, CAST(unnest(range(len(xs))) AS INTEGER) AS point_no,
    CAST(unnest(xs) AS DOUBLE) AS x, unnest(ys) AS y
FROM traces"""

PREVIEW_FORECASTS = """
SELECT CAST(row_number() OVER (ORDER BY id, d_num) AS INTEGER) AS row_no,
    id, d, sales, pred_q5, pred_q50, pred_q95
FROM base_forecasts QUALIFY row_no <= 5"""

EXPORT_FORECASTS_WIDE = f"""
SELECT id, measure, {", ".join(f"max(forecast) FILTER (step = {k}) AS f{k}" for k in range(1, 29))}
FROM (SELECT *, d_num - max(d_num) OVER () + 28 AS step FROM base_forecasts)
UNPIVOT (forecast FOR measure IN (pred_q5, pred_q50, pred_q95))
GROUP BY id, measure"""
