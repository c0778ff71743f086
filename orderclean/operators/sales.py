"""Sales reports: monthly sales, retention, products bought together, customer scores and nested orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderclean.operators.consistency import newest_per_order
from orderclean.operators.duplicates import keep_first
from orderclean.operators.graph import category_ancestry
from orderclean.operators.reconcile import order_totals
from orderclean.session import cut_lineage

MONEY = "decimal(18,2)"
FIGURES = ("orders", "units", "gross_sales", "discounts")

# Products of one order that are paired in one task; an order with more is dealt out to blocks of about this many.
BLOCK_PRODUCTS = 500


def _month(instant: str | Column) -> Column:
    return F.date_format(instant, "yyyy-MM")


def monthly_category_sales(items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units, gross sales and discounts by month of the order and top-level category.

    One line per product of an order counts, if it has a quantity and its order a date; of several dates the
    earliest counts.  Lines without a known product, category or top-level category stand under a null
    category.  Every table is reduced to one row per id before it is joined, so each line counts once.  Lines
    are added up per order first, so no step has to gather the orders of a whole month.
    """
    lines = keep_first(items, ["order_id", "product_id"], "order_item_id").filter("quantity is not null")
    dated = orders.groupBy("order_id").agg(_month(F.min("order_date")).alias("month")).filter("month is not null")
    roots = category_ancestry(categories).select("category_id", "root_category_id")
    rooted = products.groupBy("product_id").agg(F.min("category_id").alias("category_id")).join(roots, "category_id", "left")
    rooted = cut_lineage(rooted.select("product_id", "root_category_id"))
    sold = lines.join(dated, "order_id").join(rooted, "product_id", "left")
    of_order = sold.groupBy("month", "root_category_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("gross_sales"), F.sum("discount").alias("discounts")
    )
    return of_order.groupBy("month", "root_category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("gross_sales").cast(MONEY).alias("gross_sales"),
        F.coalesce(F.sum("discounts"), F.lit(0)).cast(MONEY).alias("discounts"),
    )


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two monthly reports that differ, with each figure before and after; null where a report lacks the row."""
    old, new = (report.withColumnsRenamed({c: f"{c}_{when}" for c in FIGURES}) for report, when in ((before, "before"), (after, "after")))
    old = old.withColumnsRenamed({"month": "_month", "root_category_id": "_root"})
    same_row = F.col("month").eqNullSafe(F.col("_month")) & F.col("root_category_id").eqNullSafe(F.col("_root"))
    both = old.join(new, same_row, "full")
    differs = F.lit(False)
    for c in FIGURES:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    # Months are never null, so a missing one tells which report lacks the row.
    root = F.when(F.col("month").isNull(), F.col("_root")).otherwise(F.col("root_category_id"))
    figures = [f"{c}_{when}" for c in FIGURES for when in ("before", "after")]
    return both.filter(differs).select(F.coalesce("month", "_month").alias("month"), root.alias("root_category_id"), *figures)


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in one month, how many order again in each later month.

    A customer is reduced to the set of months with an order, however many orders there are.
    """
    active = orders.filter("order_date is not null and customer_id is not null").groupBy("customer_id")
    months = active.agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    visits = months.select(F.array_min("months").alias("first"), F.explode("months").alias("later"))
    since = F.months_between("later", "first").cast("int")
    counted = visits.groupBy(_month("first").alias("cohort_month"), since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    sized = counted.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def _pairs(contents: DataFrame) -> DataFrame:
    """(product_id_a, product_id_b) for every two products of one order; ``contents`` has one row for each order and product.

    The products of an order are dealt to blocks, and each two blocks meet under a key of their own.  A task so
    gets a bounded part of the pairs, however many products an order has.
    """
    sizes = contents.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    dealt = cut_lineage(contents.join(sizes, "order_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    lower = dealt.select("order_id", F.col("block").alias("lower"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("upper"), F.col("product_id").alias("a"))
    upper = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "block")).alias("lower"), F.col("block").alias("upper"), F.col("product_id").alias("b"))
    # Two products of one block meet twice there, and each also meets itself.
    met = lower.join(upper, ["order_id", "lower", "upper"]).filter("lower < upper or a < b")
    return met.select(F.least("a", "b").alias("product_id_a"), F.greatest("a", "b").alias("product_id_b"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every two products that an order holds together, the number of such orders, and their lift.

    The lift says how much more often the two meet than they would if customers chose them independently.
    """
    contents = items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    contents = cut_lineage(contents)
    total = contents.select("order_id").distinct().count()
    holding = cut_lineage(contents.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n")))
    together = cut_lineage(_pairs(contents).groupBy("product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in "ab":
        together = together.join(holding.select(F.col("product_id").alias(f"product_id_{side}"), F.col("n").alias(f"n_{side}")), f"product_id_{side}")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return together.select("product_id_a", "product_id_b", "orders_together", lift.alias("lift"))


def values_at(df: DataFrame, column: str, places: list[int]) -> list:
    """The values that stand at ``places``, counted from 1, when all rows are sorted by ``column``.

    Equal values are counted first and then dealt out in ranges; only the ranges that hold a place are sorted.
    """
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(counted.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    before, holding = 0, {}
    for r in sorted(ranged.groupBy("range").agg(F.sum("n").alias("n")).collect(), key=lambda r: r["range"]):
        holding |= {place: (r["range"], place - before) for place in places if before < place <= before + r["n"]}
        before += r["n"]
    rows = ranged.filter(F.col("range").isin([k for k, _ in holding.values()]))
    up_to = rows.withColumn("up_to", F.sum("n").over(Window.partitionBy("range").orderBy("value")))
    at = [F.min(F.when((F.col("range") == k) & (F.col("up_to") >= place), F.col("value"))).alias(f"at_{i}") for i, (k, place) in enumerate(holding[p] for p in places)]
    return list(up_to.agg(*at).first())


def customer_value_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each customer's last order, orders and revenue, with a score from 1 to 5 for each.

    A score is one more than the fifths of all customers that lie strictly below, so ties share it.  The
    newest row of an order counts, and one line per product.
    """
    lines = keep_first(items, ["order_id", "product_id"], "order_item_id")
    dated = newest_per_order(orders).filter("order_date is not null and customer_id is not null")
    valued = dated.join(order_totals(lines), "order_id", "left")
    customers = cut_lineage(
        valued.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_total"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )
    n = customers.count()
    scored = customers
    for score, column in (("recency_score", "last_order_date"), ("frequency_score", "orders"), ("monetary_score", "revenue")):
        # At least k fifths of the rows lie below a value exactly if it exceeds the value at this place.
        limits = values_at(customers, column, [-(-k * n // 5) for k in range(1, 5)]) if n else []
        above = [(F.col(column) > F.lit(limit).cast(customers.schema[column].dataType)).cast("int") for limit in limits]
        scored = scored.withColumn(score, sum(above, F.lit(1)))
    return scored


def order_documents(orders: DataFrame, items: DataFrame, payments: DataFrame, shipping: DataFrame, reviews: DataFrame) -> DataFrame:
    """One nested record per order id found in any table: its newest row, and its lines, payments, shipments and reviews.

    Exact copies stand once, in order of their ids, and an order without any gets an empty list.  All tables
    meet in one aggregation, so no order is joined with its children.
    """
    children = {"lines": items, "payments": payments, "shipments": shipping, "reviews": reviews}
    head = ("updated_at", "order_date", "status", "customer_id")
    rows = orders.select("order_id", F.struct(*head).alias("head"))
    for name, child in children.items():
        record = F.struct(*(c for c in child.columns if c != "order_id"))
        rows = rows.unionByName(child.select("order_id", record.alias(name)), allowMissingColumns=True)
    gathered = rows.filter("order_id is not null").groupBy("order_id").agg(F.max("head").alias("head"), *(F.sort_array(F.collect_set(name)).alias(name) for name in children))
    return gathered.select("order_id", "head.customer_id", "head.order_date", "head.status", "head.updated_at", *children)
