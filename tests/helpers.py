"""Row comparison helpers and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

RETAIL_TABLES = [
    "categories",
    "customers",
    "products",
    "shop_orders",
    "order_items",
    "payments",
    "shipping",
    "reviews",
    "dump_statements",
]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> list[tuple]:
    normed = [tuple(norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RETAIL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over small Spark DataFrames (collected through pandas)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in frames.items():
        pdf = df.toPandas()
        con.register(f"__{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM __{name}")
    return con
