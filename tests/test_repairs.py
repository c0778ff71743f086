"""Date repairs keep rows and columns, land inside their windows, repeat exactly, and the full
repair leaves every scorecard counter at zero except the multi-payment ship-date case."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderclean.operators import repair as T
from orderclean.operators import scorecard as V
from orderclean.plans import timeline
from orderclean.schema import SPECS
from orderclean.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_order_date_repair_stays_in_period_and_keeps_rows(tables):
    orders = tables["shop_orders"]
    fixed = T.fix_order_dates(orders)
    assert fixed.columns == orders.columns and fixed.count() == orders.count()
    lo, hi = dt.datetime(2024, 9, 1), dt.datetime(2025, 8, 31)
    out = fixed.filter(F.col("order_date").isNotNull() & ~F.col("order_date").between(lo, hi)).count()
    assert out == 0
    redrawn = fixed.join(orders.select("order_id", F.col("order_date").alias("old")), "order_id").filter(
        F.col("old").isNotNull() & ~F.col("old").between(lo, hi)
    )
    assert redrawn.filter(F.col("order_date") > dt.datetime(2025, 8, 30, 23, 59, 59)).count() == 0
    assert fixed.filter(F.col("order_date").isNull()).count() == orders.filter(F.col("order_date").isNull()).count()


def test_repairs_do_not_depend_on_partitioning(tables):
    a = T.fix_delivery_dates(tables["shipping"]).collect()
    b = T.fix_delivery_dates(tables["shipping"].repartition(13)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_rows_sharing_an_id_get_one_repaired_value(tables):
    fixed = T.fix_order_updated_at(T.fix_order_dates(tables["shop_orders"]))
    per_key = fixed.groupBy("order_id", "order_date").agg(F.count_distinct("updated_at").alias("n"))
    assert per_key.filter("n > 1").count() == 0


def test_link_reviews_only_to_real_purchases(tables):
    t = tables
    linked = T.link_reviews_to_orders(t["reviews"], t["shop_orders"], t["order_items"], t["products"], t["customers"])
    assert linked.count() == t["reviews"].count()
    changed = linked.join(t["reviews"].select("review_id", F.col("order_id").alias("old")).distinct(), "review_id").filter(
        ~F.col("order_id").eqNullSafe(F.col("old"))
    )
    purchases = t["order_items"].select("order_id", "product_id").join(t["shop_orders"].select("order_id", "customer_id"), "order_id")
    bad = changed.join(purchases, ["order_id", "customer_id", "product_id"], "left_anti")
    assert bad.count() == 0


def test_full_repair_zeroes_the_scorecard(spark, tables, scratch_dir):
    repaired, changes = timeline.run_repairs(tables, scratch_dir)
    repaired["order_items"] = tables["order_items"]
    row = V.date_scorecard(repaired).collect()[0].asDict()
    assert all(v == 0 for k, v in row.items() if k != "invalid_ship_date")
    assert changes.count() > 0
    for name, df in repaired.items():
        assert df.count() == tables[name].count()
    again, _ = timeline.run_repairs(tables, os.path.join(scratch_dir, "again"))
    for name in ("shop_orders", "reviews"):
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, repaired[name].collect()), key=str)


def test_only_orders_with_several_dates_or_payments_still_count(tables, scratch_dir):
    orders = tables["shop_orders"]
    # Every tenth order is entered again three days later, made up for the test.
    moved = orders.filter("order_id % 10 = 0").withColumn("order_date", F.expr("order_date + INTERVAL 3 DAYS"))
    given = tables | {"shop_orders": orders.unionByName(moved)}
    repaired, _ = timeline.run_repairs(given, scratch_dir)
    several_dates = repaired["shop_orders"].groupBy("order_id").agg(F.count_distinct("order_date").alias("n")).filter("n > 1")
    several_payments = repaired["payments"].distinct().groupBy("order_id").agg(F.count("*").alias("n")).filter("n > 1")
    assert several_dates.count() > 0 and several_payments.count() > 0
    clear = repaired["shop_orders"].join(several_dates.union(several_payments), "order_id", "left_anti")
    counters = V.date_scorecard({**repaired, "order_items": tables["order_items"], "shop_orders": clear}).collect()[0].asDict()
    assert set(counters.values()) == {0}
    counters = V.date_scorecard({**repaired, "order_items": tables["order_items"]}).collect()[0].asDict()
    assert {k for k, v in counters.items() if v} <= {"invalid_payment_date", "invalid_ship_date", "invalid_review_dates"}


def test_literal_signup_repair_clears_other_signups(spark):
    from orderclean.schema import SPECS

    D = dt.datetime
    customers = spark.createDataFrame(
        [
            (1, "a", "b", "c", None, D(2025, 1, 5), None, None, 0, None),
            (2, "a", "b", "c", None, D(2024, 1, 1), None, None, 0, None),
        ],
        SPECS["customers"].schema,
    )
    orders = spark.createDataFrame([(9, 1, D(2025, 1, 1), "Pending", None), (8, 2, D(2025, 1, 1), "Pending", None)], SPECS["shop_orders"].schema)
    intended = {r["customer_id"]: r["signup_date"] for r in T.fix_signup_dates(customers, orders).collect()}
    literal = {r["customer_id"]: r["signup_date"] for r in T.fix_signup_dates(customers, orders, literal=True).collect()}
    assert intended[2] == D(2024, 1, 1) and intended[1] < D(2025, 1, 1)
    assert literal[2] is None and literal[1] <= D(2025, 1, 1)


def test_literal_overpayment_audit_joins_before_summing(spark):
    from orderclean.operators.reconcile import payment_differences
    from orderclean.schema import SPECS

    orders = spark.createDataFrame([(1, 1, None, None, None)], SPECS["shop_orders"].schema)
    items = spark.createDataFrame([(1, 1, 5, 2, dt_money("10.00"), None)], SPECS["order_items"].schema)
    pays = spark.createDataFrame(
        [(1, 1, None, None, dt_money("30.00"), None), (2, 1, None, None, dt_money("30.00"), None)], SPECS["payments"].schema
    )
    assert [r["difference"] for r in payment_differences(orders, items, pays, overpaid_only=True).collect()] == [dt_money("10.00")]
    assert payment_differences(orders, items, pays, overpaid_only=True, join_first=True).count() == 0


def dt_money(text):
    import decimal

    return decimal.Decimal(text)


def test_change_log_lists_exactly_the_changed_values(spark, tables, scratch_dir):
    repaired, changes = timeline.run_repairs(tables, os.path.join(scratch_dir, "log"))
    assert changes.columns == ["table_name", "row_id", "column_name", "old_value", "new_value"]
    assert changes.filter(F.col("old_value").eqNullSafe(F.col("new_value"))).count() == 0
    order_dates = changes.filter((F.col("table_name") == "shop_orders") & (F.col("column_name") == "order_date"))
    before = tables["shop_orders"].select(F.col("order_id").cast("string").alias("row_id"), "order_date")
    outside_period = before.filter(~F.col("order_date").between(dt.datetime(2024, 9, 1), dt.datetime(2025, 8, 31)))
    assert order_dates.select("row_id").distinct().count() == outside_period.select("row_id").distinct().count()


def test_reviews_without_order_spread_over_tasks(spark):
    reviews = spark.range(1000).selectExpr("id review_id", "if(id < 10, id, null) order_id", "timestamp_ntz'2020-01-01 00:00:00' review_date")
    orders = spark.range(10).selectExpr("id order_id", "timestamp_ntz'2025-01-01 00:00:00' order_date")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    kept = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = T.fix_review_dates(reviews, orders).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len(rows) == 1000 and sum(r["review_date"].year == 2025 for r in rows) == 10
    in_task = Counter(r["task"] for r in rows if r["order_id"] is None)
    assert max(in_task.values()) < 500


def test_order_choices_are_made_without_sorting(spark):
    orders, items, products, customers = (spark.createDataFrame([], SPECS[name].schema) for name in ("shop_orders", "order_items", "products", "customers"))
    plan = T.review_order_choices(orders, items, products, customers)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_order_choices_can_be_limited_to_reviewed_purchases(spark):
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "order_id long, customer_id long")
    items = spark.createDataFrame([(1, 5), (2, 5), (2, 6), (3, 5), (3, 7)], "order_id long, product_id long")
    products, customers = items.filter("product_id < 7"), orders.select("customer_id")
    reviews = spark.createDataFrame([(1, 5), (1, 5), (2, 7), (2, 8)], "customer_id long, product_id long")
    every = {tuple(r) for r in T.review_order_choices(orders, items, products, customers).select("customer_id", "product_id", "__linked").collect()}
    some = {tuple(r) for r in T.review_order_choices(orders, items, products, customers, reviews=reviews).select("customer_id", "product_id", "__linked").collect()}
    assert {r[:2] for r in every} == {(1, 5), (1, 6), (2, 5)}
    assert some == {r for r in every if r[:2] == (1, 5)}
