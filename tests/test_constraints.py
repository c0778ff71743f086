"""Each integrity rule finds the rows written to break it, and a restricted delete honours references."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderclean.operators import constraints as K
from orderclean.schema import SPECS

# Column values per row; columns that are not named are NULL.
ROWS = {
    "customers": [
        {"customer_id": 1, "first_name": "Ann", "last_name": "Lee", "email": "ann@shop.test"},
        {"customer_id": 2, "first_name": "Anne", "last_name": "Lee", "email": "ANN@shop.test"},
        {"customer_id": 3, "first_name": "N" * 51, "last_name": None, "email": "n@shop.test"},
        {"customer_id": 3, "first_name": "N" * 50, "last_name": "Ng", "email": "n@shop.test"},
    ],
    "categories": [{"category_id": 1, "category_name": "Cables"}, {"category_id": 2, "category_name": "Hubs", "parent_category_id": 9}],
    "products": [
        {"product_id": 1, "product_name": "Cable", "category_id": 1, "price": Decimal("99999999.99")},
        {"product_id": 2, "product_name": "Hub", "category_id": 2, "price": Decimal("5.00")},
        {"product_id": None, "product_name": "Lamp", "category_id": 2, "price": Decimal("5.00")},
    ],
    "shop_orders": [{"order_id": 1, "customer_id": 1, "status": "Pending"}, {"order_id": 2, "customer_id": 8, "status": "pending"}],
    "order_items": [{"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "unit_price": Decimal("1.00")}],
    "payments": [{"payment_id": 1, "order_id": 1, "amount": None, "currency": "US DOLLARS!"}],
    "shipping": [{"shipping_id": 1, "order_id": 1, "status": "Cancelled"}, {"shipping_id": 2, "order_id": 1, "status": "Lost"}],
    "reviews": [
        {"review_id": 1, "customer_id": 1, "product_id": 1, "rating": 5},
        {"review_id": 2, "customer_id": 1, "product_id": 1, "rating": 0},
        {"review_id": 3, "customer_id": 1, "product_id": 1, "rating": 6},
    ],
}

VIOLATIONS = {
    "check_primary_keys": {("customers", "customer_id", "3"), ("products", "product_id", None)},
    "check_not_null": {("customers", "last_name", "3"), ("payments", "amount", "1")},
    "check_foreign_keys": {("categories", "parent_category_id", "2"), ("shop_orders", "customer_id", "2")},
    "check_enums": {("shop_orders", "status", "2"), ("shipping", "status", "2")},
    "check_ranges": {("reviews", "rating", "2"), ("reviews", "rating", "3")},
    "check_type_limits": {("customers", "first_name", "3"), ("payments", "currency", "1")},
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: spark.createDataFrame([tuple(row.get(c) for c in SPECS[name].column_names) for row in rows], SPECS[name].schema)
        for name, rows in ROWS.items()
    }


def _found(violations):
    rows = [(r["table_name"], r["column_name"], r["row_key"]) for r in violations.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("check", VIOLATIONS)
def test_rule_finds_exactly_the_broken_rows(tables, check):
    assert _found(getattr(K, check)(tables)) == VIOLATIONS[check]


def test_one_email_of_two_customers(tables):
    assert _found(K.check_unique_email(tables["customers"])) == {("customers", "email", "1"), ("customers", "email", "2")}


def test_restricted_delete_keeps_all_or_deletes_all(spark, tables):
    children = {"in_order_items": (tables["order_items"], "product_id"), "in_reviews": (tables["reviews"], "product_id")}

    def delete(*ids):
        requested = spark.createDataFrame([(i,) for i in ids], "id bigint")
        left, blocked = K.delete_restrict(tables["products"], "product_id", requested, children)
        return {r["product_name"] for r in left.collect()}, [tuple(r) for r in blocked.collect()]

    assert delete(1, 2) == ({"Cable", "Hub", "Lamp"}, [(1, True, True)])
    assert delete(2) == ({"Cable", "Lamp"}, [])


def test_more_ids_take_more_tasks(spark):
    ids = spark.range(1000).selectExpr("id % 100 as id")
    failing = ids.filter(F.raise_error(F.lit("rows were counted")).isNull())
    assert K.deal_by_id(failing, "id", per_task=100, size=250)._jdf.queryExecution().optimizedPlan().numPartitions() == 3
    dealt = K.deal_by_id(ids, "id", per_task=100)
    assert dealt.rdd.getNumPartitions() == 11
    assert dealt.groupBy("id", F.spark_partition_id()).count().filter("count = 10").count() == 100
    missing = K.missing_parents(spark.range(5).toDF("__ref"), [spark.range(7).toDF("__ref"), spark.sql("select 9L __ref union all select null")])
    assert sorted(r[0] for r in missing.collect()) == [5, 6, 9]


def test_large_tables_are_checked_in_more_tasks(spark, monkeypatch):
    deal = K.deal_by_id
    monkeypatch.setattr(K, "deal_by_id", lambda rows, id_col, *_: deal(rows, id_col, per_task=10))
    specs = {"categories": SPECS["categories"]}
    rows = {"categories": spark.range(100).selectExpr("id as category_id", "'x' as category_name", "cast(null as long) as parent_category_id")}
    assert K.check_primary_keys(rows, specs).rdd.getNumPartitions() == 11
    nothing = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    flagged = K.quarantine(nothing | rows)["categories"]
    assert flagged.rdd.getNumPartitions() == 11 and flagged.filter("quarantined").isEmpty()
