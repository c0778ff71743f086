"""Defaults fill omitted columns only; new ids are dense, above the maximum and split-independent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderclean.schema import SPECS
from orderclean.sources import batch
from orderclean.sources.store import TableStore


def test_defaults_fill_only_omitted_columns(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 6, dt.datetime(2025, 1, 1))]
    b = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date timestamp_ntz")
    as_of = dt.datetime(2025, 9, 1)
    out = batch.apply_defaults(b, SPECS["shop_orders"], as_of)
    assert out.columns == SPECS["shop_orders"].column_names
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted(
        [(1, 5, None, "Pending", as_of), (1, 5, None, "Pending", as_of), (2, 6, dt.datetime(2025, 1, 1), "Pending", as_of)],
        key=str,
    )


def test_assign_ids_dense_and_split_independent(spark):
    existing = spark.createDataFrame([(10,), (42,), (7,)], "customer_id bigint")
    rows = [(s, t) for s in (5, 9, 200, 3000) for t in range(1, 4)]
    b = spark.createDataFrame(rows, "statement_id bigint, tuple_no int")
    out = batch.assign_ids(b.repartition(5), existing, "customer_id", ["statement_id", "tuple_no"])
    got = sorted((r["statement_id"], r["tuple_no"], r["customer_id"]) for r in out.collect())
    assert [g[2] for g in got] == list(range(43, 43 + len(rows)))
    again = batch.assign_ids(b.coalesce(1), existing, "customer_id", ["statement_id", "tuple_no"])
    assert sorted((r["statement_id"], r["tuple_no"], r["customer_id"]) for r in again.collect()) == got
    assert out.filter(F.col("customer_id").isNull()).count() == 0


def test_assign_ids_orders_text_dates_and_nothing(spark):
    existing = spark.createDataFrame([], "k bigint")
    rows = [(f"{i * 37 % 100:02}", dt.date(2025, 1, 1) + dt.timedelta(days=i * 53 % 100)) for i in range(100)]
    b = spark.createDataFrame(rows, "name string, day date").repartition(7)
    for column in ("name", "day"):
        got = batch.assign_ids(b, existing, "k", [column]).orderBy("k").collect()
        assert [r["k"] for r in got] == list(range(1, 101))
        assert [r[column] for r in got] == sorted(r[column] for r in got)
    assert batch.assign_ids(b.limit(0), existing, "k", ["name"]).count() == 0


def test_append_binds_by_position(spark, scratch_dir):
    rows = [(1, "Toys", None), (2, "Games", 1)]
    b = spark.createDataFrame(rows, "a int, b string, c int")
    store = TableStore(spark, scratch_dir, {"categories": SPECS["categories"].schema})
    batch.append_rows(store, {"categories": b}, "first")
    batch.append_rows(store, {"categories": b}, "second")
    got = store.table("categories")
    assert got.schema == SPECS["categories"].schema
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows * 2, key=str)
