"""The stored test tables: where they lie, and a DuckDB connection over them."""

import os
from pathlib import Path

import duckdb

TABLES = [
    "order_msgs",
    "line_msgs",
    "wide_msgs",
    "user_info",
    "product_info",
    "metrics_time_window",
    "metrics_category_top",
    "metrics_user_level",
    "metrics_city",
    "metrics_brand_top",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_for(folder: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / (name + '.parquet')}')")
    return con
