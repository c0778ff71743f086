"""From raw tables to a database without a broken rule.

Each step returns all rows with the rules they break in ``rules``, so that rejected rows can be kept with
their reasons.  Parents are settled before their children, since a rejected parent takes its children along:
categories and customers, then products and orders, then all that belongs to an order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key
from orderclean.operators.constraints import IDS_PER_TASK, MONEY_LIMIT, deal_by_id
from orderclean.schema import TableSpec
from orderclean.session import new_run_dir
from orderclean.sources.writes import write_and_read


def newest_per_order(orders: DataFrame) -> DataFrame:
    """Of the rows sharing an order id, the one updated last; then by date, status and customer, null being lowest."""
    newest = F.max(F.struct("updated_at", "order_date", "status", "customer_id")).alias("newest")
    return orders.groupBy("order_id").agg(newest).select("order_id", "newest.customer_id", "newest.order_date", "newest.status", "newest.updated_at")


def merge_by_id(rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct, size: int | None = None) -> DataFrame:
    """``rows`` with those that share an id, or have none, replaced by what ``merge`` makes of them.

    Only ids are shuffled to find these rows.  The shared ids and the merged rows are written: mostly they are
    few, all other rows then stay where they lie, and each use of the result reads ``rows`` once.  ``size`` is
    the number of ``rows``, if it is known.
    """
    ids = rows.select(F.col(key).alias("_shared")).filter("_shared is not null")
    shared = deal_by_id(ids, "_shared", IDS_PER_TASK, size).groupBy("_shared").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_shared")
    shared = write_and_read(shared, new_run_dir(rows.sparkSession, "shared_ids"))
    marked = rows.join(shared, F.col(key) == F.col("_shared"), "left")
    alone = F.col("_shared").isNull() & F.col(key).isNotNull()
    merged = write_and_read(merge(marked.filter(~alone).drop("_shared")), new_run_dir(rows.sparkSession, "merged_rows"))
    return marked.filter(alone).drop("_shared").unionByName(merged)


def broken_rules(spec: TableSpec) -> Column:
    """The rules a row breaks by itself, each as 'rule column': missing values, unknown statuses, ranges and limits."""
    tests = [("primary_key", spec.key, F.col(spec.key).isNull())]
    tests += [("not_null", c, F.col(c).isNull()) for c in spec.required]
    tests += [("enum", c, ~F.col(c).isin(*allowed)) for c, allowed in spec.enums.items()]
    tests += [("range", c, ~F.col(c).between(low, high)) for c, (low, high) in spec.ranges.items()]
    tests += [("type_limit", c, F.char_length(c) > n) for c, n in spec.max_lengths.items()]
    tests += [("type_limit", c, F.abs(F.col(c)) >= MONEY_LIMIT) for c in spec.money]
    return F.array_compact(F.array(*(F.when(test, F.lit(f"{rule} {column}")) for rule, column, test in tests)))


def check_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with the ``rules`` each breaks by itself."""
    return rows.select(*spec.column_names).withColumn("rules", broken_rules(spec))


def check_references(checked: DataFrame, spec: TableSpec, missing: dict[str, DataFrame]) -> DataFrame:
    """``checked`` rows with their references to missing rows added to ``rules``; a null reference is none.

    ``missing`` holds, for each parent table to check, the ids that are referred to but do not remain in it, as
    found by ``missing_parents``.
    """
    for key in spec.foreign_keys:
        if key.parent in missing:
            lost = missing[key.parent].withColumnRenamed("__ref", "_lost")
            checked = checked.join(lost, F.col(key.column) == F.col("_lost"), "left")
            rules = F.when(F.col("_lost").isNotNull(), F.array_append("rules", F.lit(f"foreign_key {key.column}"))).otherwise(F.col("rules"))
            checked = checked.withColumn("rules", rules).drop("_lost")
    return checked


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") == 0).drop("rules")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") > 0)


def merged_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, email, owner_id) of customers whose email the database holds for that of a lower id, the owner."""
    keyed = customers.select("customer_id", "email", db_text_key("email").alias("_email"))
    owners = keyed.groupBy("_email").agg(F.min("customer_id").alias("owner_id"))
    return keyed.join(owners, "_email").filter("customer_id <> owner_id").select("customer_id", "email", "owner_id")


def move_to_owner(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the customer_id of merged accounts replaced by their owner's; other customers stay."""
    moved = merged.select(F.col("customer_id").alias("_from"), "owner_id")
    owner = F.coalesce("owner_id", "customer_id")
    return rows.join(moved, F.col("customer_id") == F.col("_from"), "left").withColumn("customer_id", owner).drop("_from", "owner_id")


def without_lost_parents(categories: DataFrame) -> DataFrame:
    """Categories whose parent is not among them become top-level ones."""
    known = categories.select(F.col("category_id").alias("_parent"))
    return categories.join(known, F.col("parent_category_id") == F.col("_parent"), "left").withColumn("parent_category_id", F.col("_parent")).drop("_parent")
