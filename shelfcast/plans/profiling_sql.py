"""DuckDB reference SQL for the exact results of :mod:`shelfcast.plans.profiling`."""

from shelfcast.plans.inputs_sql import (
    CELLS_CTE,
    CELLS_WITH_FIRST_SALE_CTE,
    PANEL_CTE,
    UNTRIMMED_FEATURES_CTE,
)

SERIES_LIFECYCLE = f"""
WITH {CELLS_CTE},
checked AS (
    SELECT *, sales IS NOT NULL AND 28 = count(sales) OVER (
        PARTITION BY id ORDER BY d_num ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING
    ) AS complete
    FROM cells
),
launched AS (
    SELECT *, min(d_num) FILTER (complete AND sales > 0) OVER (PARTITION BY id) AS launch
    FROM checked
)
SELECT id, min(d_num) FILTER (sales > 0) AS first_sale_day,
    max(d_num) FILTER (sales > 0) AS last_sale_day, max(launch) AS launch_day,
    CAST(count(*) FILTER (d_num <= 55) AS INTEGER) AS warmup_days,
    CAST(count(*) FILTER (d_num > 55 AND NOT complete) AS INTEGER) AS incomplete_days,
    CAST(count(*) FILTER (complete AND (launch IS NULL OR d_num < launch)) AS INTEGER)
        AS prelaunch_days,
    CAST(count(*) FILTER (complete AND d_num >= launch) AS INTEGER) AS kept_days
FROM launched GROUP BY id"""

STOCKOUT_SPELLS = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
days AS (
    SELECT *, count(*) FILTER (sales IS DISTINCT FROM 0) OVER w AS run,
        avg(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_before,
        CASE WHEN lead(d_num) OVER w IS NULL THEN 'end'
            WHEN lead(sales) OVER w IS NULL THEN 'missing' ELSE 'sale' END AS followed_by
    FROM dated_cells WINDOW w AS (PARTITION BY id ORDER BY d_num)
)
SELECT id, min(d_num) AS first_day, max(d_num) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
    first(mean_before ORDER BY d_num) AS prior_mean, prior_mean * n_days AS missed_units,
    last(followed_by ORDER BY d_num) AS ended_by
FROM days WHERE sales = 0 AND d_num > first_sale
GROUP BY id, run HAVING count(*) >= 7"""

DEMAND_CLASSES = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
sums AS (
    SELECT id, count(sales) FILTER (d_num >= first_sale) AS active,
        count(*) FILTER (sales > 0) AS n,
        sum(sales) AS units, sum(CAST(sales AS HUGEINT) * sales) AS squares,
        var_pop(sales) FILTER (sales > 0) / pow(avg(sales) FILTER (sales > 0), 2) AS cv2,
        100 * active < 132 * n AS regular, 100 * n * squares < 149 * units * units AS steady
    FROM dated_cells GROUP BY id
)
SELECT id, CAST(active AS INTEGER) AS active_days, CAST(n AS INTEGER) AS selling_days,
    active / nullif(n, 0) AS adi, cv2,
    CASE WHEN n = 0 THEN 'never_sold' WHEN regular AND steady THEN 'smooth'
        WHEN regular THEN 'erratic' WHEN steady THEN 'intermittent' ELSE 'lumpy' END AS demand_class
FROM sums"""

LAG_AUTOCORRELATION = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
earlier AS (
    SELECT *, unnest([1, 7, 14, 28, 35]) AS lag_days FROM dated_cells WHERE d_num >= first_sale
)
SELECT e.id, lag_days, CAST(regr_count(l.sales, e.sales) AS INTEGER) AS n_pairs,
    nullif(corr(l.sales, e.sales), CAST('NaN' AS DOUBLE)) AS correlation
FROM earlier e LEFT JOIN cells l ON l.id = e.id AND l.d_num = e.d_num + lag_days
GROUP BY e.id, lag_days"""

CALENDAR_EFFECTS = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
used AS (
    SELECT state_id, cat_id, sales, weekday, CAST(month AS VARCHAR) AS month,
        coalesce(event_type_1, 'none') AS event,
        if(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END
            = 1, 'yes', 'no') AS benefit,
        avg(sales) OVER (PARTITION BY state_id, cat_id) AS overall
    FROM dated_cells JOIN retail_calendar USING (d)
    WHERE d_num >= first_sale AND sales IS NOT NULL
)
SELECT state_id, cat_id, factor, factor_value, count(*) AS n_cells, avg(sales) AS mean_sales,
    mean_sales / nullif(max(overall), 0) AS sales_index
FROM used UNPIVOT (factor_value FOR factor IN (weekday, month, event, benefit))
GROUP BY state_id, cat_id, factor, factor_value"""

WEEKLY_REVENUE = f"""
WITH {PANEL_CTE},
sums AS (
    SELECT store_id, dept_id, wm_yr_wk, CAST(coalesce(sum(sales), 0) AS BIGINT) AS units,
        coalesce(sum(sales * sell_price), 0) AS revenue,
        CAST(coalesce(sum(sales) FILTER (sell_price IS NULL), 0) AS BIGINT) AS unpriced_units,
        count(*) - count(sales) AS missing_cells
    FROM panel WHERE wm_yr_wk IS NOT NULL GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY store_id, wm_yr_wk), 0) AS store_share
FROM sums"""

PRICE_CHANGE_EVENTS = f"""
WITH {UNTRIMMED_FEATURES_CTE}
SELECT id, d_num, sell_price, previous_price,
    sell_price / nullif(previous_price, 0) - 1 AS strict_change, price_change AS filled_change
FROM (
    SELECT *, lag(sell_price) OVER (PARTITION BY id ORDER BY d_num) AS previous_price FROM untrimmed
)
WHERE d_num > 1 AND sell_price IS DISTINCT FROM previous_price"""

PRICE_ELASTICITY = f"""
WITH {PANEL_CTE},
weeks AS (
    SELECT id, dept_id, max(sell_price) AS price, sum(sales) AS units
    FROM panel WHERE sell_price > 0
    GROUP BY id, dept_id, wm_yr_wk HAVING count(sales) = 7 AND units > 0
),
centred AS (
    SELECT id, dept_id, ln(price) - avg(ln(price)) OVER w AS x,
        ln(units) - avg(ln(units)) OVER w AS y
    FROM weeks WINDOW w AS (PARTITION BY id) QUALIFY count(DISTINCT price) OVER w >= 2
)
SELECT dept_id, count(DISTINCT id) AS n_series, count(*) AS n_weeks,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY dept_id"""

PROMOTION_LIFT = f"""
WITH {PANEL_CTE},
weeks AS (
    SELECT id, dept_id, max(sell_price) AS price, sum(sales) AS units, units * price AS revenue
    FROM panel WHERE sell_price > 0 GROUP BY id, dept_id, wm_yr_wk HAVING count(sales) = 7
),
discounts AS (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY id) AS regular,
        1 - price / regular AS discount
    FROM weeks
),
usual AS (
    SELECT id, avg(units) AS usual_units, avg(units * regular) AS usual_revenue
    FROM discounts WHERE discount < 0.05 GROUP BY id
)
SELECT dept_id, if(discount >= 0.3, 'deep', if(discount >= 0.15, 'medium', 'shallow')) AS depth,
    count(*) AS n_weeks, avg(discount) AS mean_discount,
    sum(units) / nullif(sum(usual_units), 0) - 1 AS units_lift,
    sum(revenue) / nullif(sum(usual_revenue), 0) - 1 AS revenue_lift
FROM discounts JOIN usual USING (id) WHERE discount >= 0.05 GROUP BY ALL"""

HIDDEN_DEMAND = f"""
WITH {CELLS_CTE},
habits AS (
    SELECT id, count(sales) AS n_active, count(*) FILTER (sales = 0) AS n_zeros,
        count(*) FILTER (sales = 0 AND yesterday = 0) AS n_stays
    FROM (
        SELECT *, lag(sales) OVER (w ORDER BY d_num) AS yesterday FROM cells
        WINDOW w AS (PARTITION BY id)
        QUALIFY d_num BETWEEN min(d_num) FILTER (sales > 0) OVER w
            AND max(d_num) FILTER (sales > 0) OVER w
    ) GROUP BY id
),
resumed AS (FROM ({STOCKOUT_SPELLS}) WHERE ended_by = 'sale'),
chances AS (
    SELECT id, list_sum(longest[1:3]) - 3 * coalesce(longest[4] - 1, 0) AS suspect_days,
        n_zeros - suspect_days AS usual_zeros, n_zeros - n_stays AS n_runs,
        (usual_zeros + 1) / (n_active - suspect_days + 2) AS share,
        (n_stays - suspect_days + len(longest[1:3]) + 2 * share) / (usual_zeros + 2) AS stay
    FROM habits JOIN (SELECT id, max(n_days, 4) AS longest FROM resumed GROUP BY id) USING (id)
),
spells AS (
    FROM resumed JOIN chances USING (id) WHERE n_runs * greatest(stay, share) ^ (n_days - 1) < 0.001
),
store_days AS (
    SELECT store_id, d_num, avg(sales) AS mean,
        avg(avg(sales)) OVER (
            PARTITION BY store_id ORDER BY d_num ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS mean_before
    FROM cells GROUP BY store_id, d_num
)
SELECT id, today.d_num, coalesce(today.mean / nullif(opening.mean_before, 0), 1) AS store_index,
    prior_mean * store_index AS demand
FROM spells JOIN wide_sales w USING (id)
JOIN store_days opening ON opening.store_id = w.store_id AND opening.d_num = first_day
JOIN store_days today ON today.store_id = w.store_id AND today.d_num BETWEEN first_day AND last_day
WHERE missed_units >= 6.91"""

LAUNCH_CURVES = f"""
WITH {CELLS_WITH_FIRST_SALE_CTE},
ages AS (
    SELECT *, d_num - first_sale - 1 AS age FROM dated_cells WHERE first_sale > 28 AND age >= 0
    QUALIFY (first_sale - 1) * avg(sales) OVER (PARTITION BY id) >= 6.91
),
settled AS (
    SELECT id, avg(sales) AS level FROM ages WHERE age BETWEEN 56 AND 83
    GROUP BY id HAVING count(*) = 28 AND count(sales) > 0
),
weeks AS (
    SELECT id, dept_id, age // 7 + 1 AS week_no, avg(sales) AS sold
    FROM ages WHERE age BETWEEN 0 AND 55 AND sales IS NOT NULL GROUP BY ALL
)
SELECT dept_id, week_no, count(*) AS n_series, avg(sold) AS mean_sales,
    sum(sold) / nullif(sum(level), 0) AS vs_settled
FROM weeks JOIN settled USING (id) GROUP BY ALL"""
