"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "pet_sales_raw",
    "csv_export_lines",
    "file_loads",
    "customer_dim_prev",
    "store_dim_prev",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        scale = 10 ** (digits - 1 - int(math.floor(math.log10(abs(value)))))
        return round(value * scale) / scale
    if hasattr(value, "is_integer") and not isinstance(value, float):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (
        spark_df.columns,
        columns,
    )
    got = as_multiset([tuple(r) for r in spark_df.collect()], digits)
    want = as_multiset(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
