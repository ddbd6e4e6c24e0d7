"""Column names, column types and the forecasting conventions that all stages share."""

SERIES_KEYS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
STORE_ITEM_KEYS = ("store_id", "item_id")
PRICE_KEYS = (*STORE_ITEM_KEYS, "wm_yr_wk")

DEFAULT_STATE = "CA"
HORIZON = 28
DAYS_PER_WEEK = 7
SEED = 42

LAGS = (28, 35)
ROLLING_SIZES = (7, 28)
WARMUP_DAYS = min(LAGS) + max(ROLLING_SIZES) - 1
SALES_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"rolling_mean_{n}" for n in ROLLING_SIZES),
)

LABEL = "sales"
# Row identifiers, date keys and the holdout flag, which are never used as model features.
NON_FEATURES = ("id", "d", "date", "d_num", "wm_yr_wk", "is_holdout")

QUANTILES = (0.05, 0.5, 0.95)
QUANTILE_COLUMNS = ("pred_q5", "pred_q50", "pred_q95")
MEASURES = ("sales", *QUANTILE_COLUMNS, "snaive")

LEVELS = ("Store", "Department", "Item")
# Maps each hierarchy level above the series to its grouping key.
UPPER_LEVELS = {"Department": "dept_id", "Store": "store_id"}

CALENDAR_TYPES = {
    "d": "string",
    "date": "date",
    "wm_yr_wk": "int",
    "weekday": "string",
    "wday": "int",
    "month": "int",
    "year": "int",
    "event_name_1": "string",
    "event_type_1": "string",
    "event_name_2": "string",
    "event_type_2": "string",
    "snap_ca": "int",
    "snap_tx": "int",
    "snap_wi": "int",
}
PRICE_TYPES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}


def forecast_schema(measure_type: str = "double") -> str:
    """Return the reconciled table's DDL schema. The extract uses it with ``float`` measures."""
    measures = ", ".join(f"{name} {measure_type}" for name in MEASURES)
    return f"level string, entity string, store_id string, d_num int, {measures}"
