"""Timeline jobs: the scorecard, its counters, and the date repairs bound to the retail tables.

The default business period is 2024-09-01 to 2025-08-31, both at midnight; repairs draw with seed 42.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.functions.draws import DEFAULT_SEED
from orderclean.functions.text import id_text, instant_text
from orderclean.operators import repair as T
from orderclean.operators import scorecard as V
from orderclean.plans.common import table, tables, write_many, write_result
from orderclean.schema import SPECS
from orderclean.session import cut_lineage, new_run_dir

SCORECARD_TABLES = ("shop_orders", "shipping", "order_items", "products", "customers", "payments", "reviews")


def date_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows breaking each of the nine timeline rules."""
    return V.date_scorecard(tables(spark, root, *SCORECARD_TABLES))


def _counter(spark: SparkSession, root: str, name: str) -> DataFrame:
    return V.date_scorecard(tables(spark, root, *SCORECARD_TABLES), counters=(name,))


def invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows whose order date is outside the business period."""
    return _counter(spark, root, "invalid_orders")


def invalid_orders_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows whose order update is not within two days of the order."""
    return _counter(spark, root, "invalid_orders_updated_at")


def invalid_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows where the customer signed up at or after the order."""
    return _counter(spark, root, "invalid_signup_dates")


def invalid_product_creating_date(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows where the product was created at or after the order."""
    return _counter(spark, root, "invalid_product_creating_date")


def invalid_product_updated_date(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows whose product update is not within fifteen days of creation."""
    return _counter(spark, root, "invalid_product_updated_date")


def invalid_payment_date(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows whose payment is not within two days of the order."""
    return _counter(spark, root, "invalid_payment_date")


def invalid_ship_date(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows shipped within a day of neither the order update nor the payment."""
    return _counter(spark, root, "invalid_ship_date")


def invalid_delivery_date(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows delivered outside six days after shipping."""
    return _counter(spark, root, "invalid_delivery_date")


def invalid_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Joined scorecard rows reviewed outside fifty days after the order."""
    return _counter(spark, root, "invalid_review_dates")


def date_scorecard_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records breaking each rule."""
    return V.scorecard_by_entity(tables(spark, root, *SCORECARD_TABLES))


def scorecard_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The nine counters per month of the order date."""
    return V.scorecard_by_month(tables(spark, root, *SCORECARD_TABLES))


def late_signups(spark: SparkSession, root: str) -> DataFrame:
    """Customers who signed up at or after their first order, with the gap in seconds."""
    t = tables(spark, root, "customers", "shop_orders")
    return V.late_signups(t["customers"], t["shop_orders"])


def _written(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    return write_result(spark, job, {name: df})[name]


def fix_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Orders with dates outside the business period redrawn inside it; written out."""
    return _written(spark, "fix_order_dates", "shop_orders", T.fix_order_dates(table(spark, root, "shop_orders")))


def fix_order_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """Orders with updated_at set within a day after the order date; written out."""
    return _written(
        spark, "fix_order_updated_at", "shop_orders", T.fix_order_updated_at(table(spark, root, "shop_orders"))
    )


def fix_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Customers with late signups moved before their first order; written out."""
    t = tables(spark, root, "customers", "shop_orders")
    return _written(spark, "fix_signup_dates", "customers", T.fix_signup_dates(t["customers"], t["shop_orders"]))


def fix_product_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Ordered products with creation set before their first order; written out."""
    t = tables(spark, root, "products", "order_items", "shop_orders")
    fixed = T.fix_product_created_at(t["products"], t["order_items"], t["shop_orders"])
    return _written(spark, "fix_product_created_at", "products", fixed)


def fix_product_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """Products with updates redrawn within fifteen days of creation; written out."""
    return _written(
        spark, "fix_product_updated_at", "products", T.fix_product_updated_at(table(spark, root, "products"))
    )


def fix_payment_dates(spark: SparkSession, root: str) -> DataFrame:
    """Payments redrawn within a day after the order where outside two days; written out."""
    t = tables(spark, root, "payments", "shop_orders")
    return _written(spark, "fix_payment_dates", "payments", T.fix_payment_dates(t["payments"], t["shop_orders"]))


def fix_ship_date_from_payment(spark: SparkSession, root: str) -> DataFrame:
    """Shipments dated a day after a payment made at or after the order update; written out."""
    t = tables(spark, root, "shipping", "shop_orders", "payments")
    fixed = T.fix_ship_date_from_payment(t["shipping"], t["shop_orders"], t["payments"])
    return _written(spark, "fix_ship_date_from_payment", "shipping", fixed)


def fix_ship_date_from_order(spark: SparkSession, root: str) -> DataFrame:
    """Shipments dated a day after an order update that followed a payment; written out."""
    t = tables(spark, root, "shipping", "shop_orders", "payments")
    fixed = T.fix_ship_date_from_order(t["shipping"], t["shop_orders"], t["payments"])
    return _written(spark, "fix_ship_date_from_order", "shipping", fixed)


def fix_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries redrawn under three days after shipping where outside six days; written out."""
    return _written(spark, "fix_delivery_dates", "shipping", T.fix_delivery_dates(table(spark, root, "shipping")))


def link_reviews_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Reviews pointed at an order in which their customer bought the product; written out."""
    t = tables(spark, root, "reviews", "shop_orders", "order_items", "products", "customers")
    fixed = T.link_reviews_to_orders(t["reviews"], t["shop_orders"], t["order_items"], t["products"], t["customers"])
    return _written(spark, "link_reviews_to_orders", "reviews", fixed)


def fix_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Linked reviews redrawn within fifty days of their order where outside; written out."""
    t = tables(spark, root, "reviews", "shop_orders")
    return _written(spark, "fix_review_dates", "reviews", T.fix_review_dates(t["reviews"], t["shop_orders"]))


# Instants each repaired table may change, and reviews' order link.
REPAIRED_COLUMNS = {
    "shop_orders": ("order_date", "updated_at"),
    "customers": ("signup_date",),
    "products": ("created_at", "updated_at"),
    "payments": ("payment_date",),
    "shipping": ("ship_date", "delivery_date"),
    "reviews": ("order_id", "review_date"),
}


def _change_rows(name: str, tracked: DataFrame) -> DataFrame:
    """(table_name, row_id, column_name, old_value, new_value) for every changed value of every row."""
    key = SPECS[name].key
    parts = []
    for c in REPAIRED_COLUMNS[name]:
        as_text = id_text if c == "order_id" else instant_text
        changed = tracked.filter(~F.col(c).eqNullSafe(F.col(f"__old_{c}")))
        parts.append(
            changed.select(
                F.lit(name).alias("table_name"),
                id_text(key).alias("row_id"),
                F.lit(c).alias("column_name"),
                as_text(f"__old_{c}").alias("old_value"),
                as_text(c).alias("new_value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_repairs(t: dict[str, DataFrame], out_dir: str, seed: int = DEFAULT_SEED, lo=V.PERIOD_START, hi=V.PERIOD_END, copies: bool = True):
    """Run all eleven repairs in dependency order, writing each table once it is final.

    Each repaired table is written to ``out_dir/<table>`` and read back before later steps use it,
    which keeps plans short and lets a lost executor recompute from the written files.  While a table
    is repaired it carries copies of its original repaired columns (``__old_<col>``); the repaired
    rows are checkpointed once and written twice: the table itself and its changed values under
    ``out_dir/_changes/<table>``.  Tables that depend only on the repaired
    orders are written side by side.  Returns (repaired tables, change log), both read back.
    Copies of a row share their entries in the log; with ``copies`` false there are none to look for.
    """
    spark = t["shop_orders"].sparkSession
    tracked = {
        name: t[name].select("*", *[F.col(c).alias(f"__old_{c}") for c in cols]) for name, cols in REPAIRED_COLUMNS.items()
    }

    def save(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            kept = dict(zip(frames, pool.map(cut_lineage, frames.values())))
        writes = []
        for name, df in kept.items():
            writes.append((df.select(*SPECS[name].column_names), f"{out_dir}/{name}"))
            changes = _change_rows(name, df)
            writes.append((changes.distinct() if copies else changes, f"{out_dir}/_changes/{name}"))
        write_many(writes)
        return {name: spark.read.schema(SPECS[name].schema).parquet(f"{out_dir}/{name}") for name in frames}

    orders = save({"shop_orders": T.fix_order_updated_at(T.fix_order_dates(tracked["shop_orders"], lo, hi, seed), seed)})[
        "shop_orders"
    ]
    middle = save(
        {
            "customers": T.fix_signup_dates(tracked["customers"], orders, seed),
            "products": T.fix_product_updated_at(
                T.fix_product_created_at(tracked["products"], t["order_items"], orders, seed), seed
            ),
            "payments": T.fix_payment_dates(tracked["payments"], orders, seed),
        }
    )
    customers, products, payments = middle["customers"], middle["products"], middle["payments"]
    shipping = T.fix_ship_date_from_payment(tracked["shipping"], orders, payments)
    shipping = T.fix_ship_date_from_order(shipping, orders, payments)
    shipping = T.fix_delivery_dates(shipping, seed)
    reviews = T.link_reviews_to_orders(tracked["reviews"], orders, t["order_items"], products, customers, seed)
    reviews = T.fix_review_dates(reviews, orders, seed)
    last = save({"shipping": shipping, "reviews": reviews})
    repaired = {
        "shop_orders": orders,
        "customers": customers,
        "products": products,
        "payments": payments,
        "shipping": last["shipping"],
        "reviews": last["reviews"],
    }
    change_log = spark.read.parquet(*[f"{out_dir}/_changes/{name}" for name in REPAIRED_COLUMNS])
    return repaired, change_log


def repair_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Repair every instant in dependency order, write the repaired tables and a change log, and
    return the date scorecard of the repaired tables."""
    t = tables(spark, root, *SCORECARD_TABLES)
    repaired, _ = run_repairs(t, new_run_dir(spark, "repair_timeline"))
    return V.date_scorecard({**repaired, "order_items": t["order_items"]})


def repair_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every value the timeline repair changes: (table_name, row_id, column_name, old_value, new_value).

    Runs the same repairs as ``repair_timeline`` and returns the written change log.
    """
    _, change_log = run_repairs(tables(spark, root, *SCORECARD_TABLES), new_run_dir(spark, "repair_change_log"))
    return change_log
