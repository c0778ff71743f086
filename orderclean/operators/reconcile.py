"""Money checks: catalogue prices against line prices, and payments against order totals.

Order totals are always aggregated per order before they meet payments, so an order with two
payments is compared twice against one total instead of doubling it, and the join sees one row per
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key
from orderclean.operators.repair import lookup

TOTAL_TYPE = "decimal(18,2)"


def order_totals(items: DataFrame) -> DataFrame:
    """Per order_id of the lines: sum(unit_price * quantity) (NULL quantities ignored) and line count."""
    return items.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast(TOTAL_TYPE).alias("order_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def known_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Totals of orders present in ``orders`` that have at least one line with a quantity."""
    totals = order_totals(items).filter(F.col("order_total").isNotNull()).select("order_id", "order_total")
    return totals.join(orders.select("order_id"), "order_id", "left_semi")


def price_mismatches(products: DataFrame, items: DataFrame) -> DataFrame:
    """Each (product row, line) pair of one product whose prices differ, with price minus unit_price."""
    p = products.select("product_id", "price").filter(F.col("price").isNotNull())
    i = items.select(F.col("product_id").alias("item_product_id"), "unit_price")
    joined = p.join(i, p["product_id"] == i["item_product_id"], "inner")
    diff = (F.col("price") - F.col("unit_price")).cast("decimal(11,2)")
    return joined.select("product_id", "item_product_id", "price", "unit_price", diff.alias("difference")).filter(
        F.col("difference") != 0
    )


def payment_differences(
    orders: DataFrame, items: DataFrame, payments: DataFrame, overpaid_only: bool = False, join_first: bool = False
) -> DataFrame:
    """Distinct (order_id, payment_amount) pairs that differ from the order's line total, ordered by order.

    ``overpaid_only`` keeps only payments above the total.  ``join_first=True`` reproduces the
    cleaning script's audit as written: lines are joined to payments before they are summed per
    (order, amount), so an order with two payments of one amount counts its lines twice.
    """
    pays = payments.select("order_id", F.col("amount").alias("payment_amount"))
    if join_first:
        lines = items.select("order_id", (F.col("unit_price") * F.col("quantity")).alias("__line"))
        joined = (
            orders.select("order_id")
            .join(lines, "order_id")
            .join(pays, "order_id")
            .groupBy("order_id", "payment_amount")
            .agg(F.sum("__line").cast(TOTAL_TYPE).alias("order_total"))
        )
    else:
        totals = known_order_totals(orders, items)
        joined = pays.join(totals, "order_id", "inner")
    diff = (F.col("payment_amount") - F.col("order_total")).cast("decimal(18,2)")
    out = joined.select("order_id", "payment_amount", "order_total", diff.alias("difference"))
    out = out.filter(F.col("difference") > 0) if overpaid_only else out.filter(F.col("difference") != 0)
    return out.distinct().orderBy("order_id", "payment_amount")


def fix_payment_amounts(payments: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Payments with each amount set to its order's line total where they differ.

    Payments of orders missing from ``orders`` or without a total keep their amount; every payment
    of an order gets the full total, even when the order was paid in parts.  A total too large for
    the money type is an error.
    """
    totals = known_order_totals(orders, items).withColumnRenamed("order_total", "__total")
    joined = lookup(payments, totals, "order_id")
    fitting = F.col("__total").try_cast("decimal(10,2)")
    too_large = F.raise_error(F.concat(F.lit("order total does not fit the amount: "), F.col("__total").cast("string"))).cast("decimal(10,2)")
    new_total = F.when(F.col("__total").isNotNull() & fitting.isNull(), too_large).otherwise(fitting)
    fixed = F.when(new_total.isNotNull() & (F.col("amount") != new_total), new_total).otherwise(F.col("amount"))
    return joined.select(*[fixed.alias(c) if c == "amount" else F.col(c) for c in payments.columns])


def changed_payments(tracked: DataFrame) -> DataFrame:
    """Distinct payments whose ``amount`` differs from their ``old_amount``."""
    changed = tracked.filter(F.col("old_amount") != F.col("amount"))
    return changed.select("payment_id", "order_id", "old_amount", F.col("amount").alias("new_amount")).distinct()


def incomplete_orders(orders: DataFrame, payments: DataFrame, shipping: DataFrame) -> DataFrame:
    """Orders lacking a payment or a shipment, with flags for which one exists."""
    ids = orders.select("order_id").distinct()
    paid = payments.select("order_id").distinct().withColumn("has_payment", F.lit(True))
    shipped = shipping.select("order_id").distinct().withColumn("has_shipment", F.lit(True))
    out = ids.join(paid, "order_id", "left").join(shipped, "order_id", "left")
    out = out.select(
        "order_id",
        F.coalesce("has_payment", F.lit(False)).alias("has_payment"),
        F.coalesce("has_shipment", F.lit(False)).alias("has_shipment"),
    )
    return out.filter(~(F.col("has_payment") & F.col("has_shipment")))


def purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_id, product_id, order_id) for every order line, one row per distinct triple."""
    lines = items.select("order_id", "product_id")
    return lines.join(orders.select("order_id", "customer_id"), "order_id").distinct()


def reviews_without_purchase(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews whose customer never ordered the reviewed product."""
    lines = items.select("order_id", "product_id")
    owners = orders.select("order_id", "customer_id").distinct()
    bought = lines.join(owners, "order_id").select("customer_id", "product_id").distinct()
    r = reviews.select("review_id", "customer_id", "product_id")
    return r.join(bought, ["customer_id", "product_id"], "left_anti").distinct().select(
        "review_id", "customer_id", "product_id"
    )


def status_conflicts(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """Orders whose status disagrees with their shipments.

    Of rows sharing an order id the one updated last counts.  ``status_differs``: order and some
    shipment have statuses that the shop's database tells apart.  ``delivery_missing``: a delivered
    order has no shipment, or one without a delivery date.
    """
    newest = F.max(F.struct("updated_at", "order_date", "status"))["status"]
    current = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(newest.alias("order_status"))
    sent = shipping.groupBy("order_id").agg(
        F.sort_array(F.collect_set("status")).alias("shipment_statuses"),
        F.max(F.col("delivery_date").isNull()).alias("undelivered"),
    )
    rows = current.join(sent, "order_id", "left").withColumn("shipment_statuses", F.coalesce("shipment_statuses", F.array().cast("array<string>")))
    differs = F.exists("shipment_statuses", lambda s: db_text_key(s) != db_text_key("order_status"))
    delivered = db_text_key("order_status") == db_text_key(F.lit("Delivered"))
    rows = rows.select(
        "order_id",
        "order_status",
        "shipment_statuses",
        F.coalesce(differs, F.lit(False)).alias("status_differs"),
        F.coalesce(delivered & F.coalesce("undelivered", F.lit(True)), F.lit(False)).alias("delivery_missing"),
    )
    return rows.filter(F.col("status_differs") | F.col("delivery_missing"))


def currency_spellings(payments: DataFrame) -> DataFrame:
    """Every spelling of each currency code that has more than one, with its number of payments.

    The code is the text in upper case without white space around it; US DOLLARS stands for USD.
    """
    spelled = payments.filter(F.col("currency").isNotNull()).groupBy(F.col("currency").alias("spelling")).agg(F.count_distinct("payment_id").alias("payments"))
    bare = F.upper(F.regexp_replace("spelling", r"(?U)^\s+|\s+$", ""))
    coded = spelled.withColumn("currency_code", F.when(bare == "US DOLLARS", "USD").otherwise(bare))
    several = coded.groupBy("currency_code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return coded.join(several, "currency_code").select("currency_code", "spelling", "payments")
