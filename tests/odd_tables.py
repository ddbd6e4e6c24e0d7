"""A small synthetic retail dataset in which nearly every row covers an edge case."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schema import CALENDAR_TYPES, PRICE_TYPES, QUANTILE_COLUMNS, SERIES_KEYS

N_DAYS = 150
FORECAST_DAYS = range(116, 144)
MISSING_CALENDAR_DAY = 70
FIRST_DATE = date(2023, 10, 1)
FIRST_WEEK = 40

QUOTED_ITEM = ' tea, "green" '
# By code point the first sorts before the second; by UTF-16 code unit the order is reversed.
WIDE_ITEM = "ｍilk"
ASTRAL_ITEM = "🥛" + "x" * 220
STORE_ITEMS = [
    ("CA_1", "bread", "FOOD_1"),
    ("CA_1", "Bread", "FOOD_1"),
    ("CA_1", QUOTED_ITEM, "FOOD_2"),
    ("CA_1", WIDE_ITEM, "FOOD_2"),
    ("CA_1", ASTRAL_ITEM, "FOOD_2"),
    ("CA_1", "two\nlines", "HOME_1"),
    ("CA_1", "gappy", "HOME_1"),
    ("CA_1", "never", "HOME_1"),
    ("CA_1", "silent", "HOME_1"),
    ("CA_1", "sold out", "FOOD_1"),
    ("CA_2", "bread", "HOME_1"),
    ("CA_2", "steady", "FOOD_1"),
    ("CA_2", "early", "FOOD_1"),
    ("CA_2", "new", "FOOD_2"),
    ("West", "newest", "FOOD_2"),
    ("TX_1", "bread", "FOOD_1"),
    ("TX_1", "bulk", "HOME_1"),
    ("WI_1", "unpriced", "FOOD_1"),
    ("WI_2", "never", "HOME_1"),
]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
KEY_TYPES = dict.fromkeys(SERIES_KEYS, "string")

# Deliberately malformed CSV files. A None entry skips that line number.
SALES_FILES = {
    "a.csv": [
        "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3",
        "x,i,D,C,S,CA,1,2,3",
        '"y,""z""",i,D,C,S,CA,4,,007',
        "x,i,D,C,S,CA,5,6,7",
        "",
        "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3",
        "short,i,D,C,S,CA,1",
        "long,i,D,C,S,CA,1,2,3,4",
        ",i,D,C,S,CA,1,2,3",
        "negative,i,D,C,S,CA,1,-2,3",
        "huge,i,D,C,S,CA,1,2,1234567890",
        "arabic,i,D,C,S,CA,1,2,٣",
    ],
    "b.csv": ["d_2,state_id,store_id,cat_id,dept_id,item_id,id,d_4", ",CA,S,C,E,i,x,9"],
    "c.csv": ["id,item_id,dept_id,cat_id,store_id,d_1", "x,i,D,C,S,8"],
    "d.csv": [
        "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_1",
        "x,i,D,C,S,CA,8,8",
    ],
    "e.csv": [None, "x,i,D,C,S,CA,8"],
}
PRICE_FILES = {
    "a.csv": [
        "store_id,item_id,wm_yr_wk,sell_price",
        "S,i,2301,1.50",
        "S,i,2302,2",
        "S,i,02302,3",
        'S,"j,k",2301,0',
        'S,i,2303,"3,49"',
        "S,i,2303,$4.20",
        "S,i,2303,4.",
        "S,i,wk 12,1",
        "S,,2303,1",
    ],
    "b.csv": [
        "remark,sell_price,wm_yr_wk,item_id,store_id,remark",
        '"a, b",,2301,i,S,',
    ],
    "c.csv": ["store_id,item_id,wm_yr_wk,sell_price,item_id", "S,i,2301,9,i"],
}


def write_edge_case_tables(folder: Path) -> None:
    """Write all eight tables as Parquet files, with rows in random order."""
    rng = np.random.default_rng(7)
    sales = {
        _make_series_keys(*entry): _make_daily_sales(entry[1], rng)
        for entry in STORE_ITEMS
    }
    day_types = {f"d_{day}": "int" for day in range(1, N_DAYS + 1)}
    tables = {
        "wide_sales": _make_arrow_table(
            [(*k, *units) for k, units in sales.items()], KEY_TYPES | day_types
        ),
        "retail_calendar": _make_calendar(),
        "sell_prices": _make_prices(rng),
        "base_forecasts": _make_forecasts(sales, rng),
        "sales_feed": _make_reports(rng),
        "price_feed": _make_price_changes(rng),
        "sales_csv_lines": _make_csv_lines(SALES_FILES),
        "price_csv_lines": _make_csv_lines(PRICE_FILES),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), folder / f"{name}.parquet"
        )


def _make_arrow_table(rows: list[tuple], types: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in types.items()})
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )


def _random_choice(rng: np.random.Generator, values):
    return values[rng.integers(len(values))]


def _make_series_keys(store: str, item: str, department: str) -> tuple[str, ...]:
    state = "CA" if store == "West" else store[:2]
    return f"{item}_{store}", item, department, department[:4], store, state


def _week_id(day: int) -> int:
    year, week = divmod(FIRST_WEEK - 1 + (day - 1) // 7, 52)
    return 2301 + 100 * year + week


def _midnight_utc(day: int) -> datetime:
    return datetime.combine(FIRST_DATE + timedelta(day - 1), datetime.min.time(), UTC)


def _make_daily_sales(item: str, rng: np.random.Generator) -> list[int | None]:
    rate = 4 if item == "sold out" else _random_choice(rng, [0.2, 1, 6])
    overrides = {
        "never": [(1, N_DAYS, 0)],
        "silent": [(1, N_DAYS, None)],
        "steady": [(1, N_DAYS, 2)],
        "early": [(1, N_DAYS, 0), (10, 10, 5)],
        "new": [(1, 39, 0), (40, 40, 3)],
        "newest": [(1, 139, 0), (140, 140, 1)],
        "gappy": [(3, 3, None), (20, 29, 0), (30, 32, None), (120, 120, None)],
        "sold out": [(80, 95, 0), (141, N_DAYS, 0)],
        "bulk": [(5, 6, 2_000_000_000)],
    }
    units = rng.poisson(rate, N_DAYS).tolist()
    for first_day, last_day, value in overrides.get(item, []):
        units[first_day - 1 : last_day] = [value] * (last_day - first_day + 1)
    return units


def _make_calendar() -> pa.Table:
    events = {
        60: ('Fête, "grande"', "Cultural", None, None),
        86: ("Winter", "National", "Solstice", "Religious"),
        145: ("Unheard of", "Sporting", None, None),
    }

    def make_row(day: int) -> tuple:
        dt = FIRST_DATE + timedelta(day - 1)
        date_parts = f"{dt:%A}", (day - 1) % 7 + 1, dt.month, dt.year
        snap_flags = (int(dt.day % k == 0) for k in (2, 3, 5))
        return (
            f"d_{day}",
            dt,
            _week_id(day),
            *date_parts,
            *events.get(day, [None] * 4),
            *snap_flags,
        )

    days = (day for day in range(1, N_DAYS + 21) if day != MISSING_CALENDAR_DAY)
    return _make_arrow_table(list(map(make_row, days)), CALENDAR_TYPES)


def _make_prices(rng: np.random.Generator) -> pa.Table:
    prices = [*[2.5] * 8, 2.3, 2.0, 1.5, 250.0, 0.0, None, float("nan")]
    store_items = [entry[:2] for entry in STORE_ITEMS if entry[1] != "unpriced"] + [
        ("CA_1", "unsold")
    ]
    rows = [
        (*store_item, week, _random_choice(rng, prices))
        for store_item in store_items
        for week in [*map(_week_id, range(1, N_DAYS + 21, 7)), 9999]
        if rng.random() < 0.85
    ]
    return _make_arrow_table(rows, PRICE_TYPES)


def _make_forecasts(sales: dict[tuple, list], rng: np.random.Generator) -> pa.Table:
    series = {keys: units for keys, units in sales.items() if keys[1] != "Bread"}
    series[_make_series_keys("TX_2", "no history", "FOOD_3")] = [1] * N_DAYS
    rows = []
    for keys, units in series.items():
        for day in FORECAST_DAYS[-5:] if keys[1] == "newest" else FORECAST_DAYS:
            # Multiples of 0.25 sum exactly as floats. The quantiles often tie, cross or go negative.
            quantiles = (
                rng.integers([-2, -1, 4], [4, 12, 30]) / 4 * (keys[1] != "never")
            )
            if rng.random() < 0.93:
                rows.append((*keys, f"d_{day}", day, units[day - 1], *quantiles))
    quantile_types = dict.fromkeys(QUANTILE_COLUMNS, "double")
    return _make_arrow_table(
        rows,
        KEY_TYPES | {"d": "string", "d_num": "int", "sales": "int"} | quantile_types,
    )


def _make_reports(rng: np.random.Generator) -> pa.Table:
    unmatched_keys = [("CA_1", None), ("CA_1", "bread "), ("?", "bread")]
    store_items = [entry[:2] for entry in STORE_ITEMS] + unmatched_keys
    days = [2, 31, 60, MISSING_CALENDAR_DAY, 120, 140, *[151, 152, 158] * 3, 169, 400]
    # This correction reverses an item's first sale, which changes its launch date.
    rows = [
        (1, "West", "newest", "d_140", 0, "counted twice", _midnight_utc(N_DAYS + 5))
    ]
    for report_id in range(2**40, 2**40 + 300):
        day = _random_choice(rng, days)
        day_label = _random_choice(
            rng, [*[f"d_{day}"] * 20, f"D_{day}", f"d_0{day}", "d_x", "", None]
        )
        # Cover the late-arrival boundary: exactly two days is late, one second less is on time.
        sent_at = _midnight_utc(day + _random_choice(rng, [1, 2, 2, 9])) - timedelta(
            0, _random_choice(rng, [0, 1])
        )
        units = _random_choice(rng, [0, 0, 1, 2, 3, 7, -1, None])
        row = (
            report_id,
            *_random_choice(rng, store_items),
            day_label,
            units,
            None,
            sent_at,
        )
        rows += [row] * _random_choice(rng, [1, 1, 1, 3])
    key_types = dict.fromkeys(["store_id", "item_id", "d"], "string")
    value_types = {"sales": "int", "note": "string", "sent_at": "timestamp"}
    return _make_arrow_table(rows, {"report_id": "bigint"} | key_types | value_types)


def _make_price_changes(rng: np.random.Generator) -> pa.Table:
    store_items = [
        *(entry[:2] for entry in STORE_ITEMS[::3]),
        ("CA_1", None),
        ("CA_9", "unknown"),
    ]
    rows = []
    for change_id in range(150):
        week = _random_choice(
            rng, [_week_id(60), _week_id(151), _week_id(158), _week_id(169), 9999, None]
        )
        change_type = _random_choice(
            rng, [*["set"] * 5, "withdraw", "withdraw", "SET", None]
        )
        price = _random_choice(rng, [1.25, 3.0, 4.5, 0.0, -1.0, float("nan"), None])
        sent_at = _midnight_utc(N_DAYS + int(rng.integers(3)))
        price = None if change_type == "withdraw" else price
        row = (
            change_id,
            *_random_choice(rng, store_items),
            week,
            change_type,
            price,
            sent_at,
        )
        rows += [row] * _random_choice(rng, [1, 1, 2])
    key_types = {
        "change_id": "bigint",
        "store_id": "string",
        "item_id": "string",
        "wm_yr_wk": "int",
    }
    return _make_arrow_table(
        rows,
        key_types | {"kind": "string", "sell_price": "double", "sent_at": "timestamp"},
    )


def _make_csv_lines(files: dict[str, list[str | None]]) -> pa.Table:
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return _make_arrow_table(
        rows, {"file_name": "string", "line_no": "bigint", "line": "string"}
    )
