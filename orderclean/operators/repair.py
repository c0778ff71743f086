"""Repairs of order, customer, product, payment, shipment and review instants, and of review links.

Every repair returns its whole target table: the same rows (copies kept), the same columns, only
the repaired column changed.  An update that takes its value from another table becomes a left join
to a source reduced to one row per key first, so a join never multiplies rows; a row with no match
keeps its value.  Tests are written as ``when(bad, new).otherwise(old)`` so that a NULL, which is
never bad, keeps its value.

Random values come from ``functions.draws.uniform``: a hash of the seed, a tag naming the column and
unit, and the row's id, so that reruns and retried tasks repeat them exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.draws import DEFAULT_SEED, SECONDS_PER_DAY, add_days, add_seconds, instant, outside, uniform
from orderclean.operators.scorecard import (
    DELIVERY_DAYS,
    PAYMENT_DAYS,
    PERIOD_END,
    PERIOD_START,
    PRODUCT_UPDATE_DAYS,
    REVIEW_DAYS,
)

# Draw sizes: days and seconds added by each repair, as whole numbers from 0 to n-1.
PRODUCT_UPDATE_DRAW_DAYS = 14
DELIVERY_DRAW_DAYS = 3
REVIEW_DRAW_DAYS = 50
SIGNUP_BACKDATE_DAYS = 20
PRODUCT_CREATED_BACKDATE_DAYS = 49


def _replace(df: DataFrame, column: str, value: Column) -> DataFrame:
    """``df`` with ``column`` replaced by ``value``, every other column and the column order kept."""
    return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def lookup(df: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Left join to ``source``, which must hold one row per ``key``.

    Rows without a key match nothing; a hash of their first column deals them out, or all would meet in one task.
    """
    place = F.coalesce(F.col(key), F.xxhash64(df.columns[0]))
    found = source.withColumnRenamed(key, "__key")
    return df.join(found, (place == F.col("__key")) & F.col(key).isNotNull(), "left").drop("__key")


def _first_order_dates(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: the earliest non-NULL order_date."""
    return orders.groupBy(key).agg(F.min("order_date").alias("__order_date"))


def fix_order_dates(
    orders: DataFrame, lo: dt.datetime = PERIOD_START, hi: dt.datetime = PERIOD_END, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Redraw order dates outside [lo, hi] to lo + U(days in period) days + U(86400) seconds."""
    span = (hi - lo).days
    lo_c = instant(lo)
    hi_c = instant(hi)
    od = F.col("order_date")
    new = add_seconds(
        add_days(lo_c, uniform(seed, "shop_orders.order_date.day", "order_id", n=span)),
        uniform(seed, "shop_orders.order_date.second", "order_id", n=SECONDS_PER_DAY),
    )
    return _replace(orders, "order_date", F.when(~od.between(lo_c, hi_c), new).otherwise(od))


def fix_order_updated_at(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Set every updated_at to order_date + U(86400) seconds (NULL where order_date is NULL)."""
    new = add_seconds(F.col("order_date"), uniform(seed, "shop_orders.updated_at.second", "order_id", n=SECONDS_PER_DAY))
    return _replace(orders, "updated_at", new)


def fix_signup_dates(
    customers: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED, literal: bool = False
) -> DataFrame:
    """Move signups at or after the customer's first order to first order - (1 + U(20)) days.

    ``literal=True`` follows the repair script as written: the offset is U(20) days (0 to 19, so a
    signup can land on the first order itself), and every other customer's signup becomes NULL.
    """
    first = _first_order_dates(orders, "customer_id").withColumnRenamed("__order_date", "__first")
    joined = lookup(customers, first, "customer_id")
    draw = uniform(seed, "customers.signup_date.day", "customer_id", n=SIGNUP_BACKDATE_DAYS)
    back = draw if literal else F.lit(1) + draw
    signup = F.col("signup_date")
    moved = F.when(signup >= F.col("__first"), add_days(F.col("__first"), -back))
    value = moved if literal else moved.otherwise(signup)
    return joined.select(*[value.alias(c) if c == "signup_date" else F.col(c) for c in customers.columns])


def fix_product_created_at(
    products: DataFrame, items: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set created_at of every ordered product to its first order - (1 + U(49)) days - U(86400) seconds."""
    order_dates = _first_order_dates(orders)
    first = (
        items.select("order_id", "product_id")
        .join(order_dates, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.min("__order_date").alias("__first"))
    )
    joined = lookup(products, first, "product_id")
    days = F.lit(1) + uniform(seed, "products.created_at.day", "product_id", n=PRODUCT_CREATED_BACKDATE_DAYS)
    secs = uniform(seed, "products.created_at.second", "product_id", n=SECONDS_PER_DAY)
    new = add_seconds(add_days(F.col("__first"), -days), -secs)
    value = F.when(F.col("__first").isNotNull(), new).otherwise(F.col("created_at"))
    return joined.select(*[value.alias(c) if c == "created_at" else F.col(c) for c in products.columns])


def fix_product_updated_at(products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Redraw updated_at outside [created_at, +15 days] to created_at + U(14) days + U(86400) seconds."""
    created, upd = F.col("created_at"), F.col("updated_at")
    new = add_seconds(
        add_days(created, uniform(seed, "products.updated_at.day", "product_id", n=PRODUCT_UPDATE_DRAW_DAYS)),
        uniform(seed, "products.updated_at.second", "product_id", n=SECONDS_PER_DAY),
    )
    return _replace(products, "updated_at", F.when(outside(upd, created, PRODUCT_UPDATE_DAYS), new).otherwise(upd))


def fix_payment_dates(payments: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Redraw payment dates outside [order date, +2 days] to order date + U(86400) seconds."""
    joined = lookup(payments, _first_order_dates(orders), "order_id")
    od, pd_ = F.col("__order_date"), F.col("payment_date")
    new = add_seconds(od, uniform(seed, "payments.payment_date.second", "payment_id", n=SECONDS_PER_DAY))
    value = F.when(outside(pd_, od, PAYMENT_DAYS), new).otherwise(pd_)
    return joined.select(*[value.alias(c) if c == "payment_date" else F.col(c) for c in payments.columns])


def fix_ship_date_from_payment(shipping: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Where a payment came at or after the order's last update, ship one day after the earliest such payment.

    A payment qualifies against some order row exactly when it is at or after the earliest updated_at
    of the order, so one row per order is enough to find the earliest qualifying payment.
    """
    earliest_update = orders.groupBy("order_id").agg(F.min("updated_at").alias("__upd"))
    qualifying = (
        payments.select("order_id", "payment_date")
        .join(earliest_update, "order_id", "inner")
        .filter(F.col("payment_date") >= F.col("__upd"))
        .groupBy("order_id")
        .agg(F.min("payment_date").alias("__pay"))
    )
    joined = lookup(shipping, qualifying, "order_id")
    value = F.when(F.col("__pay").isNotNull(), add_days(F.col("__pay"), 1)).otherwise(F.col("ship_date"))
    return joined.select(*[value.alias(c) if c == "ship_date" else F.col(c) for c in shipping.columns])


def fix_ship_date_from_order(shipping: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Where the order's last update came after a payment, ship one day after the latest such update.

    An update qualifies exactly when it is after the order's earliest payment, so the latest
    qualifying update is the latest update, if that is after the earliest payment.
    """
    latest_update = orders.groupBy("order_id").agg(F.max("updated_at").alias("__upd"))
    earliest_payment = payments.groupBy("order_id").agg(F.min("payment_date").alias("__pay"))
    qualifying = latest_update.join(earliest_payment, "order_id", "inner").filter(F.col("__upd") > F.col("__pay"))
    joined = lookup(shipping, qualifying.select("order_id", "__upd"), "order_id")
    value = F.when(F.col("__upd").isNotNull(), add_days(F.col("__upd"), 1)).otherwise(F.col("ship_date"))
    return joined.select(*[value.alias(c) if c == "ship_date" else F.col(c) for c in shipping.columns])


def fix_delivery_dates(shipping: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Redraw deliveries outside [ship_date, +6 days] to ship_date + U(3) days + U(86400) seconds."""
    sd, dd = F.col("ship_date"), F.col("delivery_date")
    new = add_seconds(
        add_days(sd, uniform(seed, "shipping.delivery_date.day", "shipping_id", n=DELIVERY_DRAW_DAYS)),
        uniform(seed, "shipping.delivery_date.second", "shipping_id", n=SECONDS_PER_DAY),
    )
    return _replace(shipping, "delivery_date", F.when(outside(dd, sd, DELIVERY_DAYS), new).otherwise(dd))


def review_order_choices(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED, reviews: DataFrame | None = None
) -> DataFrame:
    """One order per (customer_id, product_id) purchase: the purchase order with the smallest hash.

    With ``reviews``, only for purchases that one of them is about.

    All orders of a customer containing a product are candidates; the choice is an aggregate, which
    Spark combines map-side, so a customer with a huge order history costs no single hot task.
    """
    candidates = items.select("order_id", "product_id").join(orders.select("order_id", "customer_id").distinct(), "order_id")
    if reviews is not None:
        candidates = candidates.join(reviews.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_semi")
    rank = F.xxhash64(F.lit(seed), F.col("customer_id"), F.col("product_id"), F.col("order_id"))
    choices = candidates.groupBy("customer_id", "product_id").agg(F.min_by("order_id", rank).alias("__linked"))
    return choices.join(products.select("product_id"), "product_id", "left_semi").join(customers.select("customer_id"), "customer_id", "left_semi")


def link_reviews_to_orders(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Point each review at an order in which its customer bought the product; no candidate, no change."""
    choices = review_order_choices(orders, items, products, customers, seed, reviews)
    joined = reviews.join(choices, ["customer_id", "product_id"], "left")
    value = F.coalesce(F.col("__linked"), F.col("order_id"))
    return joined.select(*[value.alias(c) if c == "order_id" else F.col(c) for c in reviews.columns])


def fix_review_dates(reviews: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Redraw linked review dates outside [order date, +50 days] to order date + U(50) days."""
    joined = lookup(reviews, _first_order_dates(orders), "order_id")
    od, rd = F.col("__order_date"), F.col("review_date")
    new = add_days(od, uniform(seed, "reviews.review_date.day", "review_id", n=REVIEW_DRAW_DAYS))
    value = F.when(outside(rd, od, REVIEW_DAYS), new).otherwise(rd)
    return joined.select(*[value.alias(c) if c == "review_date" else F.col(c) for c in reviews.columns])
