"""The timeline rules and the date scorecard.

The scorecard counts rows of a wide join: every order left-joined to its shipments, its lines and
their products, its customer, its payments and the reviews naming it.  One order with three lines,
two payments and two reviews stands for 12 joined rows.  Materialising that join multiplies the
children of each order, and a few orders with many children would dominate one task.

Instead the counters are computed from per-order counts.  For one order row ``o`` with ``n_X``
rows of child X (a missing child still yields one joined row, so its factor is ``max(n_X, 1)``),
a test that looks only at ``o`` counts ``prod_X max(n_X, 1)`` joined rows, and a test that looks at
one child row ``x`` counts ``[test(o, x)]`` times the factors of the other children.

Where all children of an order lie on one side of a window's bounds, their first and last instants tell
how many fail.  Otherwise each child is compared with the order row, if the order has only one that needs
it.  For orders with several such rows ``weight_outside`` adds up the children before and after the window
from running sums per order and day, so no child is ever paired with more than one order row, nor with more
than one shipment.

Customers and products are looked up by id; their copies share one id and one set of values, so
they are reduced to one row per id with a copy count.  These lookups are checkpointed before they
are joined: Spark then sees a plain input on both sides and can split a customer or product that
holds a large share of all rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderclean.functions.draws import add_days, instant, outside
from orderclean.session import cut_lineage, new_run_dir
from orderclean.sources.writes import write_and_read

# The business period: orders must fall between these instants, both at midnight.
PERIOD_START = dt.datetime(2024, 9, 1)
PERIOD_END = dt.datetime(2025, 8, 31)

COUNTERS = (
    "invalid_orders",
    "invalid_orders_updated_at",
    "invalid_signup_dates",
    "invalid_product_creating_date",
    "invalid_product_updated_date",
    "invalid_payment_date",
    "invalid_ship_date",
    "invalid_delivery_date",
    "invalid_review_dates",
)

# Accepted windows in days after the reference instant.
ORDER_UPDATE_DAYS = 2
PRODUCT_UPDATE_DAYS = 15
PAYMENT_DAYS = 2
SHIP_DAYS = 1
DELIVERY_DAYS = 6
REVIEW_DAYS = 50


def _ts(value: dt.datetime) -> Column:
    return instant(value)


def _flag(test: Column) -> Column:
    """1 where ``test`` is true, 0 where it is false or unknown."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def customer_lookup(customers: DataFrame) -> DataFrame:
    rows = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c_rows"), F.min("signup_date").alias("signup_date"))
    return cut_lineage(rows)


def product_lookup(products: DataFrame) -> DataFrame:
    rows = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_rows"),
        F.min("created_at").alias("created_at"),
        F.min("updated_at").alias("p_updated_at"),
    )
    return cut_lineage(rows)


def _window_bounds(start: Column, days: int | None, kind: str) -> Column:
    """The bounds of the window [start, start + days] as an array; with no days, of all before ``start``."""
    upper = start if days is None else F.timestamp_add("MICROSECOND", F.lit(1), add_days(start, days))
    bounds = [F.struct(F.lit(kind).alias("kind"), upper.alias("t"), F.lit(True).alias("upper"))]
    if days is not None:
        bounds.append(F.struct(F.lit(kind).alias("kind"), start.alias("t"), F.lit(False).alias("upper")))
    return F.array(*bounds)


def weight_outside(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """``bounds`` with ``missed``: the weight of the points beyond each bound, among those of its order and kind.

    ``points`` has order_id, kind, t and w; ``bounds`` has order_id, kind, t, upper and any further
    columns.  Beyond a lower bound lie the points before it, beyond an upper bound those at or after
    it, so the two bounds of a window add up to the weight outside it.  Bounds without an order id or
    instant are left out.

    Points and bounds are sorted together within one day of one order, and the days of an order are
    added up from one row each, so no task has to sort a whole order.
    """
    day = ["order_id", "kind", "day"]
    rows = bounds.unionByName(points.select("order_id", "kind", "t", "w"), allowMissingColumns=True)
    rows = rows.filter(F.col("order_id").isNotNull() & F.col("t").isNotNull()).withColumn("day", F.to_date("t"))
    whole = Window.partitionBy("order_id", "kind")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*day).agg(F.coalesce(F.sum("w"), F.lit(0)).alias("w")).select(
        *day, F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("earlier"), F.sum("w").over(whole).alias("all")
    )
    # At one instant bounds come first: a point there is not before them.
    until = Window.partitionBy(*day).orderBy("t", F.col("w").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("same_day", F.coalesce(F.sum("w").over(until), F.lit(0))).filter(F.col("w").isNull())
    before = F.col("earlier") + F.col("same_day")
    missed = F.when(F.col("upper"), F.col("all") - before).otherwise(before)
    return counted.join(days, day).select(*bounds.columns, missed.alias("missed"))


def _span(kind: str, of_kind: Column, t: str = "t", weight: str = "w") -> list[Column]:
    """First and last instant and total weight of an order's rows of one kind that have both."""
    counts = of_kind & (F.col(weight) > 0) & F.col(t).isNotNull()
    first, last = (extreme(F.when(counts, F.col(t))) for extreme in (F.min, F.max))
    return [first.alias(f"first_{kind}"), last.alias(f"last_{kind}"), F.sum(F.when(counts, F.col(weight))).alias(f"w_{kind}")]


def _missed_by_span(kind: str, start: str, days: int | None) -> Column:
    """The weight outside the window, if the span of its order's rows tells it; null if it does not."""
    first, last, weight, begin = F.col(f"first_{kind}"), F.col(f"last_{kind}"), F.col(f"w_{kind}"), F.col(start)
    end = begin if days is None else F.timestamp_add("MICROSECOND", F.lit(1), add_days(begin, days))
    before = F.lit(0) if days is None else F.when(last < begin, weight).when(first >= begin, F.lit(0))
    after = F.when(first >= end, weight).when(last < end, F.lit(0))
    return F.when(first.isNull() | begin.isNull(), F.lit(0)).otherwise(before + after).cast("bigint")


def _with_missed(rows: DataFrame, rules: dict[str, tuple[str, str, int | None]], points: DataFrame, once: list[str]) -> DataFrame:
    """``rows`` with ``fail_<rule>``: the weight of ``points`` outside the window each rule sets from the row.

    ``rows`` carries the span of its order's points, which mostly tells the weight.  Where points lie on both
    sides of a bound, the row is followed by parts of it: the sums over all of them count, and the columns
    ``once`` are 0 in the parts.  The only such row of its order has one part for each point.  Where an order
    has several, pairing would multiply them, so their points are counted by range.  Unsure rows are written:
    mostly they are few, and joins then need not shuffle all points for them.
    """
    spans = [f"{part}_{kind}" for kind, _, _ in rules.values() for part in ("first", "last", "w")]
    fails = [f"fail_{name}" for name in rules]
    rows = cut_lineage(rows.select("*", *[_missed_by_span(*rule).alias(f"fail_{name}") for name, rule in rules.items()]).drop(*spans))
    run = new_run_dir(rows.sparkSession, "unsure_rows")
    unsure = rows.filter(reduce(Column.__or__, [F.col(fail).isNull() for fail in fails])).withColumns({c: F.lit(0).cast("bigint") for c in once})
    unsure = write_and_read(unsure, f"{run}/rows")
    several = unsure.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("order_id")
    several = write_and_read(several, f"{run}/order_ids")

    def parts(found: DataFrame, weight: dict[str, Column]) -> DataFrame:
        missed = {f"fail_{name}": F.when(F.col(f"fail_{name}").isNull() & (F.col("kind") == kind), weight[name]) for name, (kind, _, _) in rules.items()}
        return found.withColumns({fail: F.coalesce(value, F.lit(0)) for fail, value in missed.items()}).select(*rows.columns)

    tests = {name: F.col("t") >= F.col(start) if days is None else outside(F.col("t"), F.col(start), days) for name, (_, start, days) in rules.items()}
    paired = points.join(unsure.join(several, "order_id", "left_anti"), "order_id")
    known = rows.withColumns({fail: F.coalesce(fail, F.lit(0)) for fail in fails})
    result = known.unionByName(parts(paired, {name: F.when(test, F.col("w")) for name, test in tests.items()}))
    if several.isEmpty():
        return result
    none = F.array().cast("array<struct<kind:string,t:timestamp_ntz,upper:boolean>>")
    windows = [F.when(F.col(f"fail_{name}").isNull(), _window_bounds(F.col(start), days, kind)).otherwise(none) for name, (kind, start, days) in rules.items()]
    bounds = unsure.join(several, "order_id", "left_semi").select("*", F.inline(F.concat(*windows)))
    counted = weight_outside(points.join(several, "order_id", "left_semi"), bounds)
    return result.unionByName(parts(counted, dict.fromkeys(rules, F.col("missed"))))


def _shipments(shipping: DataFrame, payments: DataFrame, compared: bool) -> DataFrame:
    """Shipments per order and ship date; ``w`` counts their pairs with payments they do not follow within a day.

    A shipment follows a payment in time if the payment lies within the day before it.
    """
    late = _flag(outside(F.col("delivery_date"), F.col("ship_date"), DELIVERY_DAYS))
    sent = shipping.groupBy("order_id", "ship_date").agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("fail"))
    if not compared:
        return sent.withColumnRenamed("ship_date", "t").withColumn("w", F.lit(0).cast("bigint"))
    paid = payments.select("order_id", F.lit("P").alias("kind"), F.col("payment_date").alias("t"), F.lit(1).cast("bigint").alias("w"))
    spans = paid.groupBy("order_id").agg(*_span("P", F.lit(True)))
    dated = sent.join(spans, "order_id", "left").withColumn("day_before", add_days(F.col("ship_date"), -SHIP_DAYS))
    counted = _with_missed(dated.withColumn("copies", F.col("n")), {"paid": ("P", "day_before", SHIP_DAYS)}, paid, ["n", "fail"])
    return counted.select("order_id", F.col("ship_date").alias("t"), "n", "fail", (F.col("copies") * F.col("fail_paid")).alias("w"))


# The window each rule on children sets from the order row: child kind, its start, and its days (None: all before it).
_ORDER_RULES = {
    "invalid_product_creating_date": ("L", "order_date", None),
    "invalid_payment_date": ("P", "order_date", PAYMENT_DAYS),
    "invalid_review_dates": ("R", "order_date", REVIEW_DAYS),
    "invalid_ship_date": ("S", "o_updated_at", SHIP_DAYS),
}


def _children(tables: dict[str, DataFrame], counters: tuple[str, ...]) -> DataFrame:
    """The related rows of each order with their kind and instant.

    ``n`` counts the joined rows they stand for, ``w`` those that a test against the order row can
    fail, and ``fail`` those failing a test that does not depend on it.  Instants are kept for the kinds
    that ``counters`` compare with the order row.
    """
    with ThreadPoolExecutor() as pool:
        products = pool.submit(product_lookup, tables["products"])
        sent = pool.submit(_shipments, tables["shipping"], tables["payments"], "invalid_ship_date" in counters)
    lines = tables["order_items"].select("order_id", "product_id").join(products.result(), "product_id", "left")
    found = F.coalesce("p_rows", F.lit(0))
    updated_wrongly = _flag(outside(F.col("p_updated_at"), F.col("created_at"), PRODUCT_UPDATE_DAYS))
    one = F.lit(1).cast("bigint")
    parts = {
        "L": lines.select("order_id", F.col("created_at").alias("t"), F.greatest(found, one).alias("n"), found.alias("w"), (found * updated_wrongly).alias("fail")),
        "S": sent.result(),
        "P": tables["payments"].select("order_id", F.col("payment_date").alias("t"), one.alias("n"), one.alias("w")),
        "R": tables["reviews"].select("order_id", F.col("review_date").alias("t"), one.alias("n"), one.alias("w")),
    }
    dated = {kind for name, (kind, _, _) in _ORDER_RULES.items() if name in counters}
    rows = [
        (part if kind in dated else part.withColumn("t", F.lit(None).cast("timestamp_ntz"))).withColumn("kind", F.lit(kind))
        for kind, part in parts.items()
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return union.filter(F.col("order_id").isNotNull())


ORDER_VARIANT = ["order_id", "customer_id", "order_date", "o_updated_at"]


def _order_variants(orders: DataFrame) -> DataFrame:
    """Distinct order rows as far as the rules can see them, with their number of copies ``m``."""
    o = orders.select("order_id", "customer_id", "order_date", F.col("updated_at").alias("o_updated_at"))
    return o.groupBy(*ORDER_VARIANT).agg(F.count(F.lit(1)).alias("m"))


def _sum_when(kind: str, value: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), F.lit(0))


def order_counts(tables: dict[str, DataFrame], counters: tuple[str, ...] = COUNTERS) -> DataFrame:
    """Distinct order rows: their copies, the factors ``f_X`` of their related rows, and the failing rows
    that ``counters`` need (``fail_<counter>``).

    Some rows are followed by parts, which add to their failing rows; ``own`` is 1 for a row and 0 for a part.
    """
    variants = _order_variants(tables["shop_orders"])
    rules = {name: rule for name, rule in _ORDER_RULES.items() if name in counters}
    with ThreadPoolExecutor() as pool:
        customers = pool.submit(customer_lookup, tables["customers"])
        children = _children(tables, counters)
        children = cut_lineage(children) if rules else children
    totals = children.groupBy("order_id").agg(
        *[_sum_when(kind, "n").alias(f"n_{kind}") for kind in "SLPR"],
        _sum_when("L", "fail").alias("fail_invalid_product_updated_date"),
        _sum_when("S", "fail").alias("fail_invalid_delivery_date"),
        *[column for kind, _, _ in rules.values() for column in _span(kind, F.col("kind") == kind)],
    )
    # All that later steps need of a customer is computed before orders are shuffled again.
    signed_up = (F.coalesce("c_rows", F.lit(0)) * _flag(F.col("signup_date") >= F.col("order_date"))).alias("fail_invalid_signup_dates")
    ordered = variants.join(customers.result(), "customer_id", "left").select("order_id", "order_date", "o_updated_at", "m", "c_rows", signed_up)
    counted = ordered.join(totals, "order_id", "left").withColumn("own", F.lit(1).cast("bigint"))
    if rules:
        once = ["own", "fail_invalid_signup_dates", "fail_invalid_product_updated_date", "fail_invalid_delivery_date"]
        counted = _with_missed(counted, rules, children.filter("w > 0").select("order_id", "kind", "t", "w"), once)
    factors = {"C": "c_rows"} | {kind: f"n_{kind}" for kind in "SLPR"}
    return counted.select("*", *[F.greatest(F.coalesce(n, F.lit(0)), F.lit(1)).alias(f"f_{k}") for k, n in factors.items()])


def _factors(*kinds: str) -> Column:
    return reduce(lambda a, b: a * b, [F.col(f"f_{k}") for k in kinds])


def counter_columns(counters: tuple[str, ...] = COUNTERS, lo: dt.datetime = PERIOD_START, hi: dt.datetime = PERIOD_END) -> list[Column]:
    """Sums of ``counters``, in joined rows, over the rows of ``order_counts``."""
    od, upd = F.col("order_date"), F.col("o_updated_at")
    # Failing rows of one kind, and the kinds whose rows each of them is combined with.
    failing = {
        "invalid_orders": (lambda: _flag(~od.between(_ts(lo), _ts(hi))), "CSLPR"),
        "invalid_orders_updated_at": (lambda: _flag(outside(upd, od, ORDER_UPDATE_DAYS)), "CSLPR"),
        "invalid_signup_dates": (None, "SLPR"),
        "invalid_product_creating_date": (None, "CSPR"),
        "invalid_product_updated_date": (None, "CSPR"),
        "invalid_payment_date": (None, "CSLR"),
        "invalid_ship_date": (None, "CLR"),
        "invalid_delivery_date": (None, "CLPR"),
        "invalid_review_dates": (None, "CSLP"),
    }
    sums = []
    for name in counters:
        test, others = failing[name]
        rows = F.col("own") * test() if test else F.coalesce(f"fail_{name}", F.lit(0))
        sums.append(F.sum(F.col("m") * rows * _factors(*others)).cast("bigint").alias(name))
    return sums


def date_scorecard(
    tables: dict[str, DataFrame],
    lo: dt.datetime = PERIOD_START,
    hi: dt.datetime = PERIOD_END,
    counters: tuple[str, ...] = COUNTERS,
) -> DataFrame:
    """One row: for each rule, the number of joined rows breaking it (all NULL when there are no orders)."""
    return order_counts(tables, counters).agg(*counter_columns(counters, lo, hi))


def scorecard_by_month(
    tables: dict[str, DataFrame], lo: dt.datetime = PERIOD_START, hi: dt.datetime = PERIOD_END
) -> DataFrame:
    """The nine counters per calendar month of the order date (NULL month for undated orders)."""
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    return order_counts(tables).groupBy(month).agg(*counter_columns(lo=lo, hi=hi))


def scorecard_by_entity(
    tables: dict[str, DataFrame], lo: dt.datetime = PERIOD_START, hi: dt.datetime = PERIOD_END
) -> DataFrame:
    """One row: for each rule, the number of distinct records of the owning table that break it.

    A record breaks a rule if it fails against some row it is joined to.  "Outside [d, d + n] for some
    d" is "before the latest d or after the earliest d + n", so each record is tested against the
    extremes of its order, of its payments or of the orders that hold it, never against single rows.
    """
    orders = tables["shop_orders"]
    od, upd = F.col("order_date"), F.col("updated_at")

    def span(column: str, name: str) -> list[Column]:
        return [F.min(column).alias(f"first_{name}"), F.max(column).alias(f"last_{name}")]

    def outside_some(column: str, name: str, days: int) -> Column:
        return (F.col(column) < F.col(f"last_{name}")) | (F.col(column) > add_days(F.col(f"first_{name}"), days))

    paid = tables["payments"].groupBy("order_id").agg(*span("payment_date", "paid"))
    of_order = orders.groupBy("order_id").agg(*span("order_date", "ordered"), *span("updated_at", "updated"))
    of_order = cut_lineage(of_order.join(paid, "order_id", "left"))
    ordered = tables["order_items"].join(of_order, "order_id").groupBy("product_id").agg(F.min("first_ordered").alias("first_ordered"))
    products = tables["products"].join(ordered, "product_id")
    customers = tables["customers"].join(orders.groupBy("customer_id").agg(F.min("order_date").alias("first_ordered")), "customer_id")
    payments, shipping, reviews = (tables[name].join(of_order, "order_id") for name in ("payments", "shipping", "reviews"))

    broken = {
        "invalid_orders": (orders, "order_id", ~od.between(_ts(lo), _ts(hi))),
        "invalid_orders_updated_at": (orders, "order_id", outside(upd, od, ORDER_UPDATE_DAYS)),
        "invalid_signup_dates": (customers, "customer_id", F.col("signup_date") >= F.col("first_ordered")),
        "invalid_product_creating_date": (products, "product_id", F.col("created_at") >= F.col("first_ordered")),
        "invalid_product_updated_date": (products, "product_id", outside(upd, F.col("created_at"), PRODUCT_UPDATE_DAYS)),
        "invalid_payment_date": (payments, "payment_id", outside_some("payment_date", "ordered", PAYMENT_DAYS)),
        "invalid_ship_date": (shipping, "shipping_id", outside_some("ship_date", "updated", SHIP_DAYS) & outside_some("ship_date", "paid", SHIP_DAYS)),
        "invalid_delivery_date": (shipping, "shipping_id", outside(F.col("delivery_date"), F.col("ship_date"), DELIVERY_DAYS)),
        "invalid_review_dates": (reviews, "review_id", outside_some("review_date", "ordered", REVIEW_DAYS)),
    }
    parts = [
        rows.filter(test).select(F.lit(name).alias("counter"), F.col(key).cast("bigint").alias("id"))
        for name, (rows, key, test) in broken.items()
    ]
    failures = reduce(lambda a, b: a.unionByName(b), parts).distinct()
    return failures.agg(*[F.count(F.when(F.col("counter") == c, F.col("id"))).alias(c) for c in COUNTERS])


def late_signups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who signed up at or after their first order, with the gap in seconds (0 or negative)."""
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    signups = customers.select("customer_id", "signup_date").filter(F.col("signup_date").isNotNull()).distinct()
    joined = signups.join(first, "customer_id", "inner").filter(F.col("signup_date") >= F.col("first_order_date"))
    return joined.select(
        "customer_id",
        "signup_date",
        "first_order_date",
        F.timestamp_diff("SECOND", F.col("signup_date"), F.col("first_order_date")).alias("timestamp_diff"),
    )
