"""Worked examples of the status, currency and copied-review reports, and of tables that hold nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderclean.operators import profile, reconcile, similarity
from orderclean.plans import analysis, audits
from orderclean.schema import SPECS

DAY = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 1, 2)


def test_statuses_that_disagree(spark):
    orders = [(1, 1, DAY, "Pending", DAY), (1, 1, DAY, "Delivered", LATER), (2, 1, DAY, "shipped", DAY), (3, 1, DAY, None, DAY), (4, 1, DAY, "Delivered", None), (5, 1, DAY, "Returned", DAY)]
    shipping = [(1, 1, None, None, None, DAY, None, "Délivered"), (2, 2, None, None, None, DAY, None, "Shipped"), (3, 3, None, None, None, DAY, None, "Shipped"), (5, 5, None, None, None, DAY, DAY, "Returned"), (6, 5, None, None, None, DAY, DAY, "Returned ")]
    got = reconcile.status_conflicts(spark.createDataFrame(orders, SPECS["shop_orders"].schema), spark.createDataFrame(shipping, SPECS["shipping"].schema))
    assert sorted(map(tuple, got.collect())) == [(1, "Delivered", ["Délivered"], False, True), (4, "Delivered", [], False, True), (5, "Returned", ["Returned", "Returned "], True, False)]


def test_currency_spellings(spark):
    rows = [(1, "USD"), (1, "USD"), (2, "usd "), (3, " US Dollars "), (4, "EUR"), (5, None)]
    got = reconcile.currency_spellings(spark.createDataFrame(rows, "payment_id bigint, currency string"))
    assert sorted(map(tuple, got.collect())) == [("USD", " US Dollars ", 1), ("USD", "USD", 1), ("USD", "usd ", 1)]


def test_total_too_large_for_an_amount_is_an_error(spark):
    orders = spark.createDataFrame([(1, 1, DAY, "Pending", DAY)], SPECS["shop_orders"].schema)
    items = spark.createDataFrame([(1, 1, 1, 1000)], "order_item_id bigint, order_id bigint, product_id bigint, quantity int").selectExpr("*", "cast(99999999 as decimal(10,2)) unit_price", "cast(0 as decimal(10,2)) discount")
    payments = spark.createDataFrame([(1, 1)], "payment_id bigint, order_id bigint").selectExpr("*", "cast(1 as decimal(10,2)) amount")
    with pytest.raises(Exception, match="does not fit"):
        reconcile.fix_payment_amounts(payments, orders, items).collect()


def test_copied_texts(spark):
    rows = [(3, "Great!"), (1, "gréat!"), (1, "gréat!"), (2, "Great! "), (4, None), (5, ""), (6, ""), (7, "x"), (7, "x")]
    got = similarity.identical_texts(spark.createDataFrame(rows, "review_id bigint, review_text string"), "review_id", "review_text")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2), (3, 1, 2)]


def test_empty_strings_are_values(spark):
    rows = spark.createDataFrame([("",), ("USD",), (None,)], "currency string")
    assert profile.column_profile({"payments": rows}).first()["approx_distinct"] == 2


def test_jobs_without_reviews(spark, data_dir, scratch_dir):
    for name in SPECS:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        (table.limit(0) if name == "reviews" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    counts = {r["table_name"]: tuple(r)[1:] for r in audits.quarantine_invalid_rows(spark, scratch_dir).collect()}
    assert len(counts) == len(SPECS) and counts["reviews"] == (0, 0, 0)
    assert analysis.predict_review_ratings(spark, scratch_dir).count() == 0
