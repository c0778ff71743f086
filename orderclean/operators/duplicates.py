"""Duplicate audits and first-row-per-key de-duplication.

Every audit is one aggregation: rows are grouped by the audited key and groups with more than one
row are reported with ``num_of_duplicates``.  Spark combines counts map-side before the shuffle, so a
key held by a third of all rows costs one partial count per task, not one hot task.

Text keys can be compared as the shop's database compares them (case and accents ignored, spaces
significant).  The group is then shown under its smallest spelling in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key, id_text, instant_text

COUNT_COL = "num_of_duplicates"


def find_duplicates(df: DataFrame, keys: Sequence[str], db_text: Sequence[str] = ()) -> DataFrame:
    """Groups of ``keys`` held by more than one row, with their row count.

    NULL keys form one group.  Columns in ``db_text`` are grouped by their database collation key
    and shown by the group's smallest spelling.
    """
    group_cols: list[Column] = []
    shown: list[Column] = []
    for k in keys:
        if k in db_text:
            group_cols.append(db_text_key(k).alias(f"__key_{k}"))
            shown.append(F.min(k).alias(k))
        else:
            group_cols.append(F.col(k))
    agg = df.groupBy(*group_cols).agg(*shown, F.count(F.lit(1)).alias(COUNT_COL))
    return agg.filter(F.col(COUNT_COL) > 1).select(*keys, COUNT_COL)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per ``keys``, the row with the lowest ``order_col``; exact copies of it collapse to one row.

    Implemented as a per-key minimum of the whole row (ordered by ``order_col`` first), which Spark
    aggregates partially before the shuffle, so a hot key does not land whole in one task.
    """
    ordered = [order_col, *(c for c in df.columns if c != order_col and c not in keys)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) if c in ordered else F.col(c) for c in df.columns])


def keep_first_window(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The same result as ``keep_first`` through ``row_number``; kept for plan comparisons."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in [order_col] + df.columns])
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


@dataclass(frozen=True)
class Audit:
    """One duplicate audit: the table it reads, the columns it groups by and which compare as text."""

    name: str
    table: str
    keys: tuple[str, ...]
    db_text: tuple[str, ...] = ()

    def run(self, tables: dict[str, DataFrame]) -> DataFrame:
        return find_duplicates(tables[self.table], self.keys, self.db_text)


# The seventeen duplicate audits of the cleaning job, in the order it runs them.
AUDITS: tuple[Audit, ...] = (
    Audit("dup_customer_id", "customers", ("customer_id",)),
    Audit("dup_customer_email", "customers", ("email",), ("email",)),
    Audit("dup_customer_phone", "customers", ("phone_number",), ("phone_number",)),
    Audit("dup_review_id", "reviews", ("review_id",)),
    Audit("dup_review_content", "reviews", ("customer_id", "product_id", "review_date")),
    Audit("dup_product_id", "products", ("product_id",)),
    Audit("dup_product_identity", "products", ("product_name", "category_id", "brand"), ("product_name", "brand")),
    Audit("dup_category_id", "categories", ("category_id",)),
    Audit("dup_category_name", "categories", ("category_name",), ("category_name",)),
    Audit("dup_order_id", "shop_orders", ("order_id",)),
    Audit("dup_order_customer_date", "shop_orders", ("customer_id", "order_date")),
    Audit("dup_order_item_id", "order_items", ("order_item_id",)),
    Audit("dup_order_item_product", "order_items", ("order_id", "product_id")),
    Audit("dup_payment_id", "payments", ("payment_id",)),
    Audit("dup_payment_order", "payments", ("order_id",)),
    Audit("dup_shipping_id", "shipping", ("shipping_id",)),
    Audit("dup_shipping_order", "shipping", ("order_id",)),
)
AUDITS_BY_NAME = {a.name: a for a in AUDITS}


def _key_text(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        text = instant_text(col)
    elif dtype in ("bigint", "int"):
        text = id_text(col)
    else:
        text = F.col(col)
    return F.coalesce(text, F.lit("\\N"))


def duplicate_report(tables: dict[str, DataFrame], audits: Sequence[Audit] = AUDITS) -> DataFrame:
    """All audits in one table: (audit, group_key, num_of_duplicates); empty means every audit passes.

    ``group_key`` joins the shown key values with '|', NULL written as \\N.
    """
    parts = []
    for audit in audits:
        found = audit.run(tables)
        key = F.concat_ws("|", *[_key_text(found, k) for k in audit.keys])
        parts.append(found.select(F.lit(audit.name).alias("audit"), key.alias("group_key"), F.col(COUNT_COL)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_values(df: DataFrame, value_col: str, id_col: str, count_name: str) -> DataFrame:
    """Non-NULL values of ``value_col`` held by more than one distinct ``id_col``, compared exactly."""
    pairs = df.filter(F.col(value_col).isNotNull()).select(value_col, id_col).distinct()
    counted = pairs.groupBy(value_col).agg(F.count(F.lit(1)).alias(count_name))
    return counted.filter(F.col(count_name) > 1)


def review_content_duplicates(reviews: DataFrame, literal: bool = False) -> DataFrame:
    """Reviews of one product by one customer at one instant recorded more than once.

    ``literal=True`` also groups by ``review_id``, as the cleaning script's query is written; on a
    table whose ids are unique that form can only find exact copies.
    """
    keys = ["customer_id", "product_id", "review_date"]
    return find_duplicates(reviews, (["review_id"] if literal else []) + keys)


def shipping_order_duplicates(shipping: DataFrame, literal: bool = False) -> DataFrame:
    """Orders with more than one shipment.

    ``literal=True`` groups by ``shipping_id`` and shows the smallest ``order_id`` of each group,
    the reading of the cleaning script's query that a strict SQL engine accepts.
    """
    if not literal:
        return find_duplicates(shipping, ["order_id"])
    grouped = shipping.groupBy("shipping_id").agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias(COUNT_COL))
    return grouped.filter(F.col(COUNT_COL) > 1).select("order_id", COUNT_COL)
