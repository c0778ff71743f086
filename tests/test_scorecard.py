"""The per-order decomposition of the scorecard equals counting every joined row in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderclean.operators import scorecard as V
from orderclean.schema import SPECS

D = dt.datetime
NOTHING = defaultdict(lambda: None)


def _outside(value, start, days) -> bool:
    return value is not None and start is not None and not start <= value <= start + dt.timedelta(days=days)


def _late(value, limit) -> bool:
    return value is not None and limit is not None and value >= limit


# Each rule: the table whose records it blames, and whether a joined row breaks it.
RULES = {
    "invalid_orders": ("order", lambda r: _outside(r["order"]["order_date"], D(2024, 9, 1), 364)),
    "invalid_orders_updated_at": ("order", lambda r: _outside(r["order"]["updated_at"], r["order"]["order_date"], 2)),
    "invalid_signup_dates": ("customer", lambda r: _late(r["customer"]["signup_date"], r["order"]["order_date"])),
    "invalid_product_creating_date": ("product", lambda r: _late(r["product"]["created_at"], r["order"]["order_date"])),
    "invalid_product_updated_date": ("product", lambda r: _outside(r["product"]["updated_at"], r["product"]["created_at"], 15)),
    "invalid_payment_date": ("payment", lambda r: _outside(r["payment"]["payment_date"], r["order"]["order_date"], 2)),
    "invalid_ship_date": ("shipping", lambda r: _outside(r["shipping"]["ship_date"], r["order"]["updated_at"], 1) and _outside(r["shipping"]["ship_date"], r["payment"]["payment_date"], 1)),
    "invalid_delivery_date": ("shipping", lambda r: _outside(r["shipping"]["delivery_date"], r["shipping"]["ship_date"], 6)),
    "invalid_review_dates": ("review", lambda r: _outside(r["review"]["review_date"], r["order"]["order_date"], 50)),
}


def _joined_rows(tables):
    """Every order row with each combination of its related rows; nothing stands in where there is none."""
    data = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    of = lambda name, key, value: [r for r in data[name] if value is not None and r[key] == value] or [NOTHING]
    for order in data["shop_orders"]:
        products = [p for line in of("order_items", "order_id", order["order_id"]) for p in of("products", "product_id", line["product_id"])]
        others = [of(name, "order_id", order["order_id"]) for name in ("payments", "shipping", "reviews")]
        for row in itertools.product([order], of("customers", "customer_id", order["customer_id"]), products, *others):
            yield dict(zip(("order", "customer", "product", "payment", "shipping", "review"), row))


def _counts(tables):
    """Broken rules per joined row, per blamed record and per month of the order."""
    rows, records, months = Counter(), defaultdict(set), defaultdict(Counter)
    for r in _joined_rows(tables):
        date = r["order"]["order_date"]
        month = months[date and date.strftime("%Y-%m")]
        for name, (blamed, broken) in RULES.items():
            if broken(r):
                rows[name] += 1
                month[name] += 1
                records[name].add(r[blamed][f"{blamed}_id"])
    return rows, {name: len(ids) for name, ids in records.items()}, months


def _tables(spark):
    rows = {
        "shop_orders": [
            (1, 10, D(2024, 10, 1), "Pending", D(2024, 10, 4)),
            (1, 10, D(2025, 9, 1), "Shipped", D(2025, 9, 1, 12)),
            (2, 11, D(2024, 8, 1), "Pending", None),
            (3, 99, None, None, D(2024, 12, 1)),
            (4, 10, D(2025, 8, 31, 0, 0, 1), "Delivered", D(2025, 8, 31, 1)),
            (5, 12, D(2025, 1, 1), "Returned", D(2025, 1, 2)),
        ],
        "customers": [
            (10, "A", "B", "a@x", None, D(2024, 11, 1), None, None, 1, None),
            (10, "A", "B", "a@x", None, D(2024, 11, 1), None, None, 1, None),
            (11, "C", "D", "c@x", None, None, None, None, 1, None),
            (12, "E", "F", "e@x", None, D(2025, 1, 1), None, None, 1, None),
        ],
        "products": [
            (100, "p", 1, None, None, 1, D(2024, 12, 1), D(2025, 1, 1)),
            (100, "p", 1, None, None, 1, D(2024, 12, 1), D(2025, 1, 1)),
            (101, "q", 1, None, None, 1, None, D(2025, 1, 1)),
            (102, "r", 1, None, None, 1, D(2024, 1, 1), D(2024, 1, 16)),
        ],
        "order_items": [
            (1, 1, 100, 1, None, None),
            (2, 1, 101, 1, None, None),
            (3, 1, 999, 1, None, None),
            (4, 2, 102, 1, None, None),
            (5, 4, 100, 2, None, None),
            (6, 4, 100, 2, None, None),
            (7, 77, 100, 1, None, None),
        ],
        "payments": [
            (1, 1, D(2024, 10, 2), None, None, None),
            (2, 1, D(2024, 10, 9), None, None, None),
            (3, 2, None, None, None, None),
            (4, 4, D(2025, 8, 31, 2), None, None, None),
            (4, 4, D(2025, 8, 31, 2), None, None, None),
            (5, 5, D(2025, 1, 1, 5), None, None, None),
        ],
        "shipping": [
            (1, 1, None, None, None, D(2024, 10, 3), D(2024, 10, 20), None),
            (2, 1, None, None, None, D(2024, 10, 12), None, None),
            (3, 2, None, None, None, None, D(2024, 8, 5), None),
            (4, 4, None, None, None, D(2025, 9, 10), D(2025, 9, 10), None),
            (6, 5, None, None, None, D(2025, 1, 2, 5), D(2025, 1, 2, 4), None),
        ],
        "reviews": [
            (1, 10, 100, 1, 5, "x", D(2025, 1, 1)),
            (2, 10, 100, 1, 5, "x", D(2024, 10, 5)),
            (3, 11, 102, None, 5, "x", D(2024, 8, 2)),
            (4, 10, 100, 4, 5, "x", None),
            (5, 12, 100, 5, 5, "x", D(2024, 12, 31)),
        ],
    }
    return {name: spark.createDataFrame(r, SPECS[name].schema) for name, r in rows.items()}


def _by_rule(row) -> dict[str, int]:
    return {name: row[name] for name in RULES if row[name]}


def test_scorecard_counts_joined_rows(spark):
    tables = _tables(spark)
    rows, records, months = _counts(tables)
    assert _by_rule(V.date_scorecard(tables).first()) == rows and len(rows) == len(RULES)
    assert _by_rule(V.scorecard_by_entity(tables).first()) == records
    assert {r["month"]: _by_rule(r) for r in V.scorecard_by_month(tables).collect()} == months


def test_an_order_counts_once_for_each_combination(spark):
    """An order outside the period with 3 lines and 2 reviews stands for 6 joined rows."""
    tables = {name: df.limit(0) for name, df in _tables(spark).items()}
    rows = {
        "shop_orders": [(1, 1, D(2024, 1, 1), "Pending", D(2024, 1, 1))],
        "order_items": [(i, 1, 5, 1, None, None) for i in range(3)],
        "reviews": [(i, 1, 5, 1, 5, "x", D(2024, 1, 2)) for i in range(2)],
    }
    tables |= {name: spark.createDataFrame(r, SPECS[name].schema) for name, r in rows.items()}
    assert _by_rule(V.date_scorecard(tables).first()) == {"invalid_orders": 6}


def test_scorecard_is_null_without_orders(spark):
    tables = _tables(spark)
    tables["shop_orders"] = tables["shop_orders"].limit(0)
    row = V.date_scorecard(tables).collect()[0]
    assert all(v is None for v in row)
    entity = V.scorecard_by_entity(tables).collect()[0]
    assert all(v == 0 for v in entity)


def test_hot_order_counts_without_building_the_fan_out(spark):
    """One order with 40 lines, 30 payments, 20 shipments and 25 reviews stands for 600,000 joined
    rows; the counters still equal the literal join."""
    tables = _tables(spark)
    hot = 900
    rows = {
        "shop_orders": [(hot, 10, D(2024, 10, 1), "Pending", D(2024, 10, 5))],
        "order_items": [(10_000 + i, hot, 100 if i % 2 else 101, 1, None, None) for i in range(40)],
        "payments": [(10_000 + i, hot, D(2024, 10, 1 + i % 5, i % 24), None, None, None) for i in range(30)],
        "shipping": [(10_000 + i, hot, None, None, None, D(2024, 10, 3 + i % 4), D(2024, 10, 8 + i % 7), None) for i in range(20)],
        "reviews": [(10_000 + i, 10, 100, hot, 5, "x", D(2024, 10, 1) + dt.timedelta(days=3 * i)) for i in range(25)],
    }
    for name, extra in rows.items():
        tables[name] = tables[name].unionByName(spark.createDataFrame(extra, SPECS[name].schema))
    rows, _, _ = _counts(tables)
    assert _by_rule(V.date_scorecard(tables).first()) == rows
    assert max(rows.values()) > 100_000


def test_rows_of_a_single_order_row_are_shuffled_once_to_compare_them(spark):
    """Points on both sides of a bound are compared with their order row, without sorting them or joining rows back."""
    at = lambda day: D(2025, 1, day)
    points = spark.createDataFrame([(i, "P", at(day), 1) for i in (1, 2, 3, None) for day in (1, 4, 9)], "order_id bigint, kind string, t timestamp_ntz, w bigint")
    spans = points.groupBy("order_id").agg(*V._span("P", F.col("kind") == "P"))
    missed = lambda given: V._with_missed(spark.createDataFrame(given, "order_id bigint, start timestamp_ntz, own bigint").join(spans, "order_id", "left"), {"late": ("P", "start", 2)}, points, ["own"])
    sums = lambda df: {tuple(r) for r in df.groupBy("order_id", "start").agg(F.sum("own"), F.sum("fail_late")).collect()}
    single = missed([(1, at(3), 1), (2, at(20), 1), (4, at(3), 1), (None, at(3), 1), (3, None, 1)])
    assert sums(single) == {(1, at(3), 1, 2), (2, at(20), 1, 3), (4, at(3), 1, 0), (None, at(3), 1, 0), (3, None, 1, 0)}
    assert "Window" not in single._jdf.queryExecution().optimizedPlan().toString()
    several = missed([(1, at(3), 1), (1, at(8), 1), (1, at(8), 1), (2, at(1), 1)])
    assert sums(several) == {(1, at(3), 1, 2), (1, at(8), 2, 4), (2, at(1), 1, 2)}


def test_a_window_splits_points_before_inside_and_after(spark):
    """Both ends of a window belong to it, on its first, last and any other day; other orders and kinds do not count."""
    at = lambda day, hour=0: D(2025, 1, day, hour)
    points = [(1, "P", at(1), 1), (1, "P", at(3, 12), 2), (1, "P", at(3, 13), 4), (1, "P", at(5, 12), 8), (1, "P", at(5, 13), 16), (1, "R", at(1), 32), (2, "P", at(1), 64), (1, "P", None, 128), (None, "P", at(1), 256)]
    bounds = spark.createDataFrame([(1, at(3, 12)), (1, at(9)), (3, at(1)), (1, None), (None, at(3))], "order_id bigint, start timestamp_ntz")
    bounds = bounds.select("order_id", "start", F.inline(V._window_bounds(F.col("start"), 2, "P")))
    frame = spark.createDataFrame(points, "order_id bigint, kind string, t timestamp_ntz, w bigint")
    got = V.weight_outside(frame, bounds).groupBy("order_id", "start").agg(F.sum("missed")).collect()
    assert sorted(map(tuple, got)) == [(1, at(3, 12), 1 + 16), (1, at(9), 31), (3, at(1), 0)]


def test_a_product_and_a_customer_on_most_rows_are_split(spark):
    """Spark splits the joins to the product and the customer that hold most order lines and orders."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.0",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    ids = spark.range(0, 60_000, 1, 8)
    mostly_one = F.when(F.col("id") % 10 < 6, F.lit(0)).otherwise(F.col("id"))
    filled = {
        "shop_orders": ids.select(F.col("id").alias("order_id"), mostly_one.alias("customer_id")),
        "order_items": ids.select(F.col("id").alias("order_id"), mostly_one.alias("product_id")),
        "products": ids.select(F.col("id").alias("product_id")),
        "customers": ids.select(F.col("id").alias("customer_id")),
    }
    tables = {name: df.limit(0) for name, df in _tables(spark).items()}
    tables |= {name: tables[name].unionByName(df, allowMissingColumns=True) for name, df in filled.items()}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        counts = V.date_scorecard(tables, counters=("invalid_orders",))
        counts.collect()
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    split = re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)#", plan)
    assert {"product_id", "customer_id"} <= set(split)
