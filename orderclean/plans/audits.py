"""Audit jobs over the retail tables under one folder: duplicates, constraints and money checks.

Each function takes (spark, tables_dir) and returns the audit's rows; an empty result is a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.operators import constraints as K
from orderclean.operators import duplicates as D
from orderclean.operators import reconcile as M
from orderclean.plans.common import table, tables, write_many, write_result
from orderclean.session import new_run_dir
from orderclean.schema import SPECS

ALL = tuple(SPECS)


def _audit(spark: SparkSession, root: str, name: str) -> DataFrame:
    audit = D.AUDITS_BY_NAME[name]
    return audit.run(tables(spark, root, audit.table))


def dup_customer_id(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids held by more than one row."""
    return _audit(spark, root, "dup_customer_id")


def dup_customer_email(spark: SparkSession, root: str) -> DataFrame:
    """Emails used by more than one row, compared ignoring case and accents."""
    return _audit(spark, root, "dup_customer_email")


def dup_customer_phone(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers shared by more than one row; the missing number is one group."""
    return _audit(spark, root, "dup_customer_phone")


def dup_review_id(spark: SparkSession, root: str) -> DataFrame:
    """Review ids held by more than one row."""
    return _audit(spark, root, "dup_review_id")


def dup_review_content(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of one product by one customer at one instant, recorded more than once."""
    return _audit(spark, root, "dup_review_content")


def dup_product_id(spark: SparkSession, root: str) -> DataFrame:
    """Product ids held by more than one row."""
    return _audit(spark, root, "dup_product_id")


def dup_product_identity(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once under one name, category and brand."""
    return _audit(spark, root, "dup_product_identity")


def dup_category_id(spark: SparkSession, root: str) -> DataFrame:
    """Category ids held by more than one row."""
    return _audit(spark, root, "dup_category_id")


def dup_category_name(spark: SparkSession, root: str) -> DataFrame:
    """Category names used more than once, compared ignoring case and accents."""
    return _audit(spark, root, "dup_category_name")


def dup_order_id(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by more than one row, copies and differing versions alike."""
    return _audit(spark, root, "dup_order_id")


def dup_order_customer_date(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed by one customer at one instant more than once (double submissions)."""
    return _audit(spark, root, "dup_order_customer_date")


def dup_order_item_id(spark: SparkSession, root: str) -> DataFrame:
    """Order line ids held by more than one row."""
    return _audit(spark, root, "dup_order_item_id")


def dup_order_item_product(spark: SparkSession, root: str) -> DataFrame:
    """Products entered more than once in one order."""
    return _audit(spark, root, "dup_order_item_product")


def dup_payment_id(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids held by more than one row."""
    return _audit(spark, root, "dup_payment_id")


def dup_payment_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders with more than one payment."""
    return _audit(spark, root, "dup_payment_order")


def dup_shipping_id(spark: SparkSession, root: str) -> DataFrame:
    """Shipment ids held by more than one row."""
    return _audit(spark, root, "dup_shipping_id")


def dup_shipping_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders with more than one shipment."""
    return _audit(spark, root, "dup_shipping_order")


def dup_tracking_number(spark: SparkSession, root: str) -> DataFrame:
    """Tracking numbers given to more than one distinct shipment."""
    return D.shared_values(table(spark, root, "shipping"), "tracking_number", "shipping_id", "shipments")


def duplicate_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """All seventeen duplicate audits in one written table."""
    report = D.duplicate_report(tables(spark, root, *ALL))
    return write_result(spark, "duplicate_audit_report", {"report": report})["report"]


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids that are NULL or held by more than one row, in all eight tables."""
    return K.check_primary_keys(tables(spark, root, *ALL))


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing an email with another customer id."""
    return K.check_unique_email(table(spark, root, "customers"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the columns the schema declares required."""
    return K.check_not_null(tables(spark, root, *ALL))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References that point at no parent row; NULL references pass."""
    return K.check_foreign_keys(tables(spark, root, *ALL))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    """Order and shipment statuses outside their allowed sets."""
    return K.check_enums(tables(spark, root, *ALL))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Review ratings outside 1 to 5."""
    return K.check_ranges(tables(spark, root, *ALL))


def check_type_limits(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length and money that does not fit decimal(10,2)."""
    return K.check_type_limits(tables(spark, root, *ALL))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every declared rule at once, written as a table of violations."""
    found = K.check_constraints(tables(spark, root, *ALL))
    return write_result(spark, "check_constraints", {"violations": found})["violations"]


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split each table into clean and quarantined rows, write both, and count them per table.

    Each table is written once, partitioned by ``quarantined``: the ``quarantined=false`` folder holds
    the clean rows and ``quarantined=true`` the held rows with the rules they break.
    """
    t = tables(spark, root, *ALL)
    flagged = K.quarantine(t)
    run = new_run_dir(spark, "quarantine_invalid_rows")
    write_many([(flagged[name], f"{run}/{name}") for name in ALL], partition_by=["quarantined"])
    parts = []
    for name in ALL:
        path = f"{run}/{name}"
        written = spark.read.schema(flagged[name].schema).parquet(path).select(F.lit(name).alias("table_name"), F.col("quarantined").cast("boolean"))
        given = t[name].select(F.lit(name).alias("table_name"), F.lit(None).cast("boolean").alias("quarantined"))
        parts += [written, given]
    # One aggregation over all written tables and inputs counts everything in a single job; an empty
    # table has no rows there and gets its zeros from the list of names.
    counted = (
        K.union_all(parts)
        .groupBy("table_name")
        .agg(
            F.count(F.when(F.col("quarantined").isNull(), 1)).cast("bigint").alias("rows_in"),
            F.count(F.when(~F.col("quarantined"), 1)).cast("bigint").alias("rows_clean"),
            F.count(F.when(F.col("quarantined"), 1)).cast("bigint").alias("rows_quarantined"),
        )
    )
    names = spark.createDataFrame([(name,) for name in ALL], "table_name string")
    return names.join(counted, "table_name", "left").fillna(0)


def delete_category_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Delete category 2 and clear the parent pointer of its direct children; write the new table."""
    new = K.delete_set_null(table(spark, root, "categories"), [2])
    return write_result(spark, "delete_category_set_null", {"categories": new})["categories"]


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Try to delete products out of stock (stock -1); refuse if any is still referenced."""
    t = tables(spark, root, "products", "order_items", "reviews")
    requested = t["products"].filter(F.col("stock_quantity") == -1).select(F.col("product_id").alias("id"))
    new_products, blocked = K.delete_restrict(
        t["products"],
        "product_id",
        requested,
        {"in_order_items": (t["order_items"], "product_id"), "in_reviews": (t["reviews"], "product_id")},
    )
    if new_products is not t["products"]:
        write_result(spark, "delete_restrict", {"products": new_products})
    return blocked.select(F.col("id").alias("product_id"), "in_order_items", "in_reviews")


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's line total (unit price times quantity) and line count."""
    return M.order_totals(table(spark, root, "order_items"))


def order_status_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest status differs from a shipment's, or that are delivered without a delivery date."""
    t = tables(spark, root, "shop_orders", "shipping")
    return M.status_conflicts(t["shop_orders"], t["shipping"])


def currency_standardisation(spark: SparkSession, root: str) -> DataFrame:
    """Payment currencies written in more than one way, with each spelling and its number of payments."""
    return M.currency_spellings(table(spark, root, "payments"))


def price_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose unit price differs from the catalogue price."""
    t = tables(spark, root, "products", "order_items")
    return M.price_mismatches(t["products"], t["order_items"])


def overpayments(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid more than their line total."""
    t = tables(spark, root, "shop_orders", "order_items", "payments")
    return M.payment_differences(t["shop_orders"], t["order_items"], t["payments"], overpaid_only=True)


def payment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Payments differing from their order's line total in either direction."""
    t = tables(spark, root, "shop_orders", "order_items", "payments")
    return M.payment_differences(t["shop_orders"], t["order_items"], t["payments"])


def incomplete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a payment or without a shipment."""
    t = tables(spark, root, "shop_orders", "payments", "shipping")
    return M.incomplete_orders(t["shop_orders"], t["payments"], t["shipping"])


def reviews_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of a product their customer never ordered."""
    t = tables(spark, root, "reviews", "shop_orders", "order_items")
    return M.reviews_without_purchase(t["reviews"], t["shop_orders"], t["order_items"])
