"""The clean database: small tables with expected rows, and the store it is published to."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderclean.operators.consistency import merge_by_id
from orderclean.operators.constraints import check_constraints
from orderclean.plans.publishing import SCHEMAS, _settled, database_faults, publish_clean_database
from orderclean.schema import SPECS
from orderclean.sources.store import CheckFailed, TableStore

DAY = dt.datetime(2025, 3, 1, 12)
LATER = dt.datetime(2025, 3, 2)

# Made-up shop: what happens to each row is said behind it.
ROWS = {
    "categories": [(1, "Toys", None), (2, "Games", 1), (3, "Lost", 9), (3, "Lost", 9)],  # 3 becomes top-level
    "customers": [
        (1, "A", "A", "a@x.test", None, None, None, None, None, None),
        (2, "B", "B", "Á@X.test", None, None, None, None, None, None),  # same email as 1: merged
        (3, "C", None, "c@x.test", None, None, None, None, None, None),  # no last name: rejected
        (4, "D", "D", "c@x.test", None, None, None, None, None, None),  # keeps its email, as 3 is gone
    ],
    "products": [(1, "Ball", 2, None, 5, 1, DAY, DAY), (2, "Kite", 8, None, 5, 1, DAY, DAY), (3, "Top", 3, None, None, 1, DAY, DAY)],  # 2: no category, 3: no price
    "shop_orders": [
        (1, 2, DAY, "Shipped", DAY),
        (1, 2, DAY, "Delivered", LATER),  # the newer version counts
        (1, 2, DAY, "Odd", None),
        (2, 3, DAY, "Pending", DAY),  # its customer was rejected
        (3, 4, DAY, "delivered", DAY),  # unknown status
        (4, 4, DAY, "Pending", DAY),
    ],
    "order_items": [
        (1, 1, 1, 2, 5, None),
        (2, 1, 1, 1, 5, None),  # repeats the product: dropped, not rejected
        (3, 2, 1, 1, 5, None),  # its order was rejected
        (4, 4, 2, 1, 5, None),  # its product was rejected
        (5, 4, 1, None, 5, None),  # no quantity
    ],
    "payments": [(1, 1, DAY, None, 99, "USD"), (2, 3, DAY, None, 1, "USD"), (3, 4, DAY, None, 7, "US DOLLARS AND CENTS")],
    "shipping": [(1, 1, None, None, None, DAY, DAY, "Cancelled"), (2, 2, None, None, None, DAY, DAY, None)],
    "reviews": [(1, 2, 1, None, 5, None, DAY), (2, 2, 1, 3, 5, None, DAY), (3, 1, 1, None, 6, None, DAY)],  # 2: order 3 is gone, 3: rating
}


def write_shop(spark, folder, rows):
    for name, spec in SPECS.items():
        columns = [F.col(c).cast(t) for c, t in spec.columns]
        plain = ", ".join(f"{c} {'double' if t.simpleString().startswith('decimal') else t.simpleString()}" for c, t in spec.columns)
        given = [tuple(float(v) if v is not None and t.simpleString().startswith("decimal") else v for v, (_, t) in zip(row, spec.columns)) for row in rows.get(name, [])]
        spark.createDataFrame(given, plain).select(*columns).write.parquet(f"{folder}/{name}.parquet")


def test_each_rule_on_a_small_shop(spark, scratch_dir):
    write_shop(spark, f"{scratch_dir}/given", ROWS)
    counts = {r["table_name"]: tuple(r)[1:] for r in publish_clean_database(spark, f"{scratch_dir}/given", f"{scratch_dir}/shop").collect()}
    assert counts == {
        "categories": (4, 0, 3), "customers": (4, 1, 2), "products": (3, 2, 1), "shop_orders": (6, 2, 2),
        "order_items": (5, 3, 1), "payments": (3, 2, 1), "shipping": (2, 1, 1), "reviews": (3, 2, 1),
    }
    shop = TableStore(spark, f"{scratch_dir}/shop", SCHEMAS).tables()
    assert {tuple(r)[::2] for r in shop["categories"].collect()} == {(1, None), (2, 1), (3, None)}
    assert {(r["order_id"], r["customer_id"], r["status"]) for r in shop["shop_orders"].collect()} == {(1, 1, "Delivered"), (4, 4, "Pending")}
    assert [(r["payment_id"], int(r["amount"])) for r in shop["payments"].collect()] == [(1, 10)]
    assert [(r["review_id"], r["customer_id"], r["order_id"]) for r in shop["reviews"].collect()] == [(1, 1, 1)]


def test_only_rows_sharing_an_id_are_moved(spark):
    given = spark.range(0, 1000, 1, 4).selectExpr("if(id in (7, 990), 7, if(id > 997, null, id)) AS id", "if(id > 997, 'same', 'x') AS text")
    placed = {r["id"]: r["task"] for r in given.withColumn("task", F.spark_partition_id()).collect()}
    rows = merge_by_id(given, "id").withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 998 and len({r["id"] for r in rows}) == 998
    assert all(r["task"] == placed[r["id"]] for r in rows if r["id"] not in (7, None))


def test_merged_rows_read_their_table_once(spark, scratch_dir):
    given = [(1, "x", None), (1, "x", None), (2, "y", None), (None, "z", None), (None, "z", None), (3, None, 7), (3, None, 8)]
    spark.createDataFrame(given, SCHEMAS["categories"]).write.parquet(f"{scratch_dir}/given")
    rows = merge_by_id(spark.read.schema(SCHEMAS["categories"]).parquet(f"{scratch_dir}/given"), "category_id", size=len(given))
    assert sorted(map(str, rows.collect())) == sorted(map(str, spark.createDataFrame(sorted(set(given), key=str), SCHEMAS["categories"]).collect()))
    plan = rows._jdf.queryExecution().optimizedPlan()
    reads = [leaf for leaf in (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())) if f"{scratch_dir}/given" in leaf.relation().location().rootPaths().mkString()]
    assert len(reads) == 1


def test_tables_of_a_store_read_its_log_once(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir, SCHEMAS)
    store.commit(store.write({"categories": spark.createDataFrame([(1, "x", None)], SCHEMAS["categories"])}), "first")
    reads = []
    monkeypatch.setattr(TableStore, "commits", lambda self, read=TableStore.commits: reads.append(1) or read(self))
    assert {name: df.count() for name, df in store.tables().items() if df.count()} == {"categories": 1} and len(reads) == 1


def test_checked_tables_are_not_written_on_the_way(spark, scratch_dir):
    write_shop(spark, f"{scratch_dir}/given", ROWS)
    t = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{scratch_dir}/given/{name}.parquet") for name in SPECS}
    checked = _settled(t, f"{scratch_dir}/run")
    assert {(r["payment_id"], tuple(r["rules"])) for r in checked["payments"].collect()} == {(1, ()), (2, ("foreign_key order_id",)), (3, ("type_limit currency",))}
    kept = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{scratch_dir}/run").select("path").collect()
    assert not [r["path"] for r in kept if "/merged_accounts/" not in r["path"]]


def test_laws_hold_on_odd_tables_and_on_none(spark, data_dir, scratch_dir):
    publish_clean_database(spark, f"{data_dir}/odd", f"{scratch_dir}/shop")
    shop = TableStore(spark, f"{scratch_dir}/shop", SCHEMAS).tables()
    assert check_constraints(shop).isEmpty() and not any(database_faults(shop).values())
    write_shop(spark, f"{scratch_dir}/nothing", {})
    assert {tuple(r)[1:] for r in publish_clean_database(spark, f"{scratch_dir}/nothing").collect()} == {(0, 0, 0)}


def test_failed_check_leaves_published_tables(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, {name: SPECS["categories"].schema for name in ("old", "new")})
    made = lambda i: spark.createDataFrame([(i, "x", None)], SPECS["categories"].schema)
    assert store.table("old").count() == 0
    store.publish(store.write({"old": made(1), "new": made(1)}), "first", lambda t: {"rows": 0})
    with pytest.raises(CheckFailed, match="second.*'rows': 1"):
        store.publish(store.write({"old": made(2), "new": made(2)}), "second", lambda t: {"none": 0, "rows": t["old"].count()})
    assert [df.first()[0] for df in store.tables().values()] == [1, 1]
    store.publish(store.write({"old": made(3)}), "third", lambda t: {})
    store.commit(store.write({"old": made(4)}), "fourth")
    assert sorted(r[0] for r in store.table("old").collect()) == [3, 4] and store.table("new").first()[0] == 1
