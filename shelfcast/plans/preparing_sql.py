"""DuckDB reference SQL for the results of :mod:`shelfcast.plans.preparing`."""

from shelfcast.plans.inputs_sql import CELLS_CTE, FEATURES_CTE, PANEL_CTE, PRICES_CTE
from shelfcast.schema import PRICE_TYPES, SERIES_KEYS

BUILD_MASTER = (
    f"WITH {PANEL_CTE} SELECT * EXCLUDE (d_num) FROM panel WHERE state_id = 'CA'"
)

BUILD_FEATURES = f"WITH {FEATURES_CTE} SELECT * FROM features WHERE state_id = 'CA'"

PREPARE_ALL_STATES = f"""
WITH {FEATURES_CTE}
SELECT p.state_id, p.store_id, count(DISTINCT id) AS n_series, count(*) AS master_rows,
    CAST(coalesce(sum(p.sales), 0) AS BIGINT) AS master_sales, count(f.sales) AS feature_rows,
    CAST(coalesce(sum(f.sales), 0) AS BIGINT) AS feature_sales,
    count(f.sell_price) AS priced_feature_rows, avg(f.rolling_mean_28) AS mean_rolling_28
FROM panel p LEFT JOIN features f USING (id, d_num)
GROUP BY ALL"""


def _parse_records_sql(lines_table: str) -> str:
    """Return CTEs that parse CSV lines, keeping those whose field count matches the file header."""
    return f"""
parsed AS (
    SELECT file_name, line_no, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM {lines_table}
),
records AS (
    SELECT r.*, h.fields AS header
    FROM parsed r JOIN parsed h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE r.line_no > 1 AND len(r.fields) = len(h.fields)
)"""


def _fields(names) -> str:
    return ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in names
    )


INGEST_SALES_CSV = f"""
WITH {_parse_records_sql("sales_csv_lines")},
entries AS (
    SELECT {_fields(SERIES_KEYS)}, unnest(header) AS d, unnest(fields) AS cell, file_name, line_no
    FROM records
    WHERE list_has_all(header, {list(SERIES_KEYS)}) AND list_unique(header) = len(header)
),
accepted AS (
    SELECT * FROM entries
    WHERE d NOT IN {SERIES_KEYS} AND '' NOT IN ({", ".join(SERIES_KEYS)})
    QUALIFY bool_and(regexp_full_match(cell, '[0-9]{{0,9}}')) OVER (PARTITION BY file_name, line_no)
)
SELECT {", ".join(SERIES_KEYS)}, d, TRY_CAST(cell AS INTEGER) AS sales, file_name, line_no
FROM accepted
QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY file_name DESC, line_no DESC) = 1"""

INGEST_PRICE_CSV = f"""
WITH {_parse_records_sql("price_csv_lines")},
entries AS (
    SELECT {_fields(PRICE_TYPES)}, file_name, line_no
    FROM records
    WHERE list_sort([name FOR name IN header IF name IN {tuple(PRICE_TYPES)}])
        = {sorted(PRICE_TYPES)}
),
accepted AS (
    SELECT * REPLACE (
        TRY_CAST(wm_yr_wk AS INTEGER) AS wm_yr_wk, TRY_CAST(sell_price AS DOUBLE) AS sell_price
    )
    FROM entries
    WHERE store_id <> '' AND item_id <> '' AND regexp_full_match(wm_yr_wk, '[0-9]{{1,9}}')
        AND regexp_full_match(sell_price, '([0-9]+([.][0-9]+)?)?')
)
SELECT * FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, wm_yr_wk ORDER BY file_name DESC, line_no DESC
) = 1"""

VALIDATE_INPUTS = f"""
WITH {CELLS_CTE}, {PRICES_CTE}
SELECT 'missing_cell' AS check_name, count(*) AS n_checked,
    count(*) FILTER (sales IS NULL) AS n_failed
FROM cells
UNION ALL
SELECT 'never_sold', count(*), count(*) FILTER (id NOT IN (SELECT id FROM cells WHERE sales > 0))
FROM wide_sales
UNION ALL
SELECT 'series_without_price', (SELECT count(*) FROM wide_sales), count(*)
FROM wide_sales ANTI JOIN prices USING (store_id, item_id)
UNION ALL
SELECT 'item_in_several_departments', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT dept_id) AS n FROM wide_sales GROUP BY item_id)
UNION ALL
SELECT 'day_not_in_calendar', count(*), count(*) FILTER (d NOT IN (SELECT d FROM retail_calendar))
FROM (SELECT DISTINCT d FROM cells)
UNION ALL
SELECT 'missing_price', count(*), count(*) FILTER (sell_price IS NULL) FROM prices
UNION ALL
SELECT 'nonpositive_price', count(*), count(*) FILTER (sell_price <= 0) FROM prices
UNION ALL
SELECT 'price_without_series', (SELECT count(*) FROM prices), count(*)
FROM prices ANTI JOIN wide_sales USING (store_id, item_id)
UNION ALL
SELECT 'week_not_in_calendar', (SELECT count(*) FROM prices), count(*)
FROM prices ANTI JOIN retail_calendar USING (wm_yr_wk)
UNION ALL
SELECT 'repeated_price_key', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY store_id, item_id, wm_yr_wk) AS n FROM prices)"""

PRICE_COVERAGE_AUDIT = f"""
WITH {PANEL_CTE},
sold AS (SELECT *, coalesce(sell_price, 0) <= 0 AS unpriced FROM panel WHERE sales > 0)
SELECT store_id, dept_id, count(*) AS selling_days, CAST(sum(sales) AS BIGINT) AS units,
    count(*) FILTER (unpriced) AS unpriced_days,
    CAST(coalesce(sum(sales) FILTER (unpriced), 0) AS BIGINT) AS unpriced_units,
    count(DISTINCT id) FILTER (unpriced) AS unpriced_series,
    unpriced_units / units AS unpriced_share
FROM sold GROUP BY store_id, dept_id"""

COLUMN_TYPE_PLAN = f"""
WITH {CELLS_CTE}, {PRICES_CTE},
numbers AS (
    SELECT 'wide_sales' AS table_name, d AS column_name, CAST(sales AS DOUBLE) AS number FROM cells
    UNION ALL
    SELECT 'retail_calendar', name, number FROM retail_calendar UNPIVOT INCLUDE NULLS (
        number FOR name IN (wm_yr_wk, wday, month, year, snap_ca, snap_tx, snap_wi)
    )
    UNION ALL SELECT 'sell_prices', 'wm_yr_wk', wm_yr_wk FROM prices
    UNION ALL SELECT 'sell_prices', 'sell_price', sell_price FROM prices
)
SELECT table_name, column_name, count(*) - count(number) AS n_missing,
    min(number) AS min_value, max(number) AS max_value,
    CASE
        WHEN column_name = 'sell_price'
            THEN if(max(abs(number)) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        ELSE 'int'
    END AS narrow_type
FROM numbers GROUP BY table_name, column_name"""
