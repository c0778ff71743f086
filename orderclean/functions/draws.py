"""Repeatable pseudo-random draws for the date repairs.

``rand()`` depends on how rows are split into tasks, so a rerun or a retried task would draw other
values.  A draw here is a hash of (seed, tag, key): the same row always gets the same value, rows
sharing a key get one value, and the tag keeps the draws of different columns independent.

U(n) is the first 15 hex digits of md5('seed|tag|key'), read as an integer, modulo n.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
SECONDS_PER_DAY = 86400


def uniform(seed: int, tag: str, *keys: str | Column, n: int) -> Column:
    """A whole number from 0 to n-1 drawn from (seed, tag, keys)."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(n)).cast("int")


def uniform_sql(seed: int, tag: str, keys_sql: list[str], n: int) -> str:
    """The same draw as DuckDB SQL over columns ``keys_sql``, for reference queries."""
    cat = " || '|' || ".join([f"'{seed}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys_sql])
    return f"(('0x' || substr(md5({cat}), 1, 15))::BIGINT % {n})"


def instant(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of the session and Python time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def add_days(ts: Column, days: Column | int) -> Column:
    """``ts`` plus a whole number of days (time of day kept)."""
    return F.timestamp_add("DAY", days if isinstance(days, Column) else F.lit(days), ts)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), ts)


def outside(value: Column, start: Column, days: int) -> Column:
    """True where ``value`` lies outside [start, start + days]; NULL if either side is NULL."""
    return ~value.between(start, add_days(start, days))
