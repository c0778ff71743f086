"""Sales reports on the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderclean.operators import sales
from orderclean.plans.common import table, tables, write_and_read
from orderclean.plans.loading import dump_store_of, upsert_dump_batch
from orderclean.session import new_run_dir

SALES_TABLES = ("order_items", "shop_orders", "products", "categories")


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, gross sales and discounts by month and top-level category."""
    t = tables(spark, root, *SALES_TABLES)
    return sales.monthly_category_sales(*(t[name] for name in SALES_TABLES))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each later month."""
    return sales.customer_retention(table(spark, root, "shop_orders"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products bought in one order, how often, and how much more often than by chance."""
    return sales.products_bought_together(table(spark, root, "order_items"))


def refresh_sales_after_dump(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the dump, write the monthly sales report anew, and list every figure that the dump changed.

    ``target`` is the store the dump is merged into, by default a new one that begins with the given rows.
    """
    run = new_run_dir(spark, "refresh_sales_after_dump")
    store = dump_store_of(spark, root, target or f"{run}/tables")
    categories = table(spark, root, "categories")

    def report(name: str) -> DataFrame:
        current = [store.table(t) for t in SALES_TABLES if t != "categories"]
        return write_and_read(sales.monthly_category_sales(*current, categories), f"{run}/{name}")

    before = report("previous_report")
    upsert_dump_batch(spark, root, store.root)
    return sales.changed_sales(before, report("monthly_category_sales"))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return sales.customer_value_scores(table(spark, root, "shop_orders"), table(spark, root, "order_items"))


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its lines, payments, shipments and reviews in one nested record; written out."""
    names = ("shop_orders", "order_items", "payments", "shipping", "reviews")
    records = sales.order_documents(*(table(spark, root, name) for name in names))
    return write_and_read(records, f"{new_run_dir(spark, 'order_documents')}/orders")
