"""Copies of the whole database: a clean one, one without personal data, and a small one for development."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.functions.draws import DEFAULT_SEED
from orderclean.operators import consistency as C
from orderclean.operators import duplicates as D
from orderclean.operators import reconcile as M
from orderclean.operators.constraints import check_constraints, count_rows, missing_parents
from orderclean.operators.pseudonyms import pseudonymise
from orderclean.operators.sampling import draw_sample
from orderclean.operators.scorecard import COUNTERS, date_scorecard
from orderclean.plans.common import row_counts, tables, write_and_read, write_many
from orderclean.plans.timeline import REPAIRED_COLUMNS, run_repairs
from orderclean.schema import SPECS
from orderclean.session import new_run_dir
from orderclean.sources.store import TableStore

SCHEMAS = {name: spec.schema for name, spec in SPECS.items()}


def database_faults(t: dict[str, DataFrame]) -> dict[str, int]:
    """What breaks a rule of the clean database, counted by check.

    Shipments may still count against payments: an order with two of them has no day that follows both.
    """
    scores = date_scorecard(t, counters=tuple(c for c in COUNTERS if c != "invalid_ship_date")).first().asDict()
    return {
        "constraints": check_constraints(t).count(),
        "payments": M.payment_differences(t["shop_orders"], t["order_items"], t["payments"]).count(),
        **{name: found or 0 for name, found in scores.items()},
    }


def _settled(t: dict[str, DataFrame], run: str, sizes: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Every table's distinct rows with the rules they break, parents before children.

    What is shuffled and written on the way are ids: those that rows share, those of merged accounts and those
    of missing parents.  Mostly they are few, and whole rows then stay where they lie.  ``sizes`` are the tables'
    numbers of rows, counted here if not given.
    """
    sizes = sizes or count_rows(t)
    checked: dict[str, DataFrame] = {}
    missing: dict[str, DataFrame] = {}
    for name, spec in SPECS.items():
        rows = C.merge_by_id(t[name].select(*spec.column_names), spec.key, C.newest_per_order if name == "shop_orders" else DataFrame.distinct, sizes[name])
        rows = C.check_rows(rows, spec)
        if name != "customers" and "customer_id" in rows.columns:
            rows = C.move_to_owner(rows, merged)
        checked[name] = C.check_references(rows, spec, missing)
        children = [(child.name, key.column) for child in SPECS.values() for key in child.foreign_keys if key.parent == name != child.name]
        if children:
            references = [t[child].select(F.col(column).alias("__ref")) for child, column in children]
            size = sizes[name] + sum(sizes[child] for child, _ in children)
            missing[name] = missing_parents(C.accepted(checked[name]).select(F.col(spec.key).alias("__ref")), references, size)
        if name == "customers":
            # Customers merged into another account are neither rejected nor kept.
            merged = write_and_read(C.merged_accounts(C.accepted(rows)), f"{run}/merged_accounts")
            checked[name] = rows.join(merged, (F.size("rules") == 0) & (rows["customer_id"] == merged["customer_id"]) & (rows["email"] == merged["email"]), "left_anti")
    return checked


def publish_clean_database(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn the raw tables into a database that keeps every declared rule, and publish its tables together.

    Copies of rows go; of an order's versions the newest stays; rows that break a rule are rejected, and
    with them all that refers to them; accounts with one email become one.  Then payments and dates are
    repaired.  ``target`` is the store to publish to, by default a new one of this run; if a check fails,
    what was published there before stays.  Rejected rows are written below the run's folder with their
    rules.  Returns the rows given, rejected and published of each table.
    """
    run = new_run_dir(spark, "publish_clean_database")
    t = tables(spark, root, *SPECS)
    given = write_and_read(row_counts(t, "rows_in"), f"{run}/given")
    checked = _settled(t, run, {r["table_name"]: r["rows_in"] for r in given.collect()})
    rejects = {name: C.rejected(df) for name, df in checked.items()}
    kept = {name: C.accepted(df).select(*SPECS[name].column_names) for name, df in checked.items()}

    categories = C.without_lost_parents(kept["categories"]).select(*SPECS["categories"].column_names)
    # By order, the lines need one shuffle, and later sums per order find them side by side.
    items = D.keep_first(kept["order_items"].repartition("order_id"), ["order_id", "product_id"], "order_item_id")
    write_many([(categories, f"{run}/categories"), (items, f"{run}/order_items")] + [(df, f"{run}/rejected/{name}") for name, df in rejects.items()])
    items = spark.read.schema(SCHEMAS["order_items"]).parquet(f"{run}/order_items")
    paid = M.fix_payment_amounts(kept["payments"], kept["shop_orders"], items)
    run_repairs({**kept, "order_items": items, "payments": paid}, f"{run}/repaired", copies=False)

    folders = {name: f"{run}/{'repaired/' if name in REPAIRED_COLUMNS else ''}{name}" for name in SPECS}
    store = TableStore(spark, target or f"{run}/published", SCHEMAS)
    store.publish(folders, run, database_faults)

    rejected = {name: spark.read.parquet(f"{run}/rejected/{name}") for name in SPECS}
    counts = given.join(row_counts(rejected, "rows_rejected"), "table_name")
    return write_and_read(counts.join(row_counts(store.tables(), "rows_published"), "table_name"), f"{run}/counts")


# Columns that can tell who a customer is.
PERSONAL_COLUMNS = {
    "customers": ("first_name", "last_name", "email", "phone_number"),
    "shipping": ("shipping_address", "tracking_number"),
    "reviews": ("review_text",),
}


def pseudonymise_database(spark: SparkSession, root: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Write copies of all eight tables that can be shared, with invented text for personal data; returns the customers.

    One ``secret`` gives the same text in every run.  Without one, a random secret is drawn and forgotten.
    ``target`` is the store of the copies, by default a new one of this run.
    """
    t = tables(spark, root, *SPECS)
    secret = secret or secrets.token_hex(32)
    shared = {name: pseudonymise(t[name], columns, secret) for name, columns in PERSONAL_COLUMNS.items()}
    store = TableStore(spark, target or new_run_dir(spark, "pseudonymise_database"), SCHEMAS)
    store.commit(store.write({**t, **shared}), root, replaces=True)
    return store.table("customers")


def development_sample(spark: SparkSession, root: str, share: float = 0.05, seed: int = DEFAULT_SEED, target: str | None = None) -> DataFrame:
    """Write a small copy of the eight tables without broken references, and list the ids it keeps with the reason.

    It holds a ``share`` of all customers with all that belongs to them.  ``target`` is the store of the
    copies, by default a new one of this run.
    """
    run = new_run_dir(spark, "development_sample")
    t = tables(spark, root, *SPECS)
    store = TableStore(spark, target or f"{run}/tables", SCHEMAS)
    folders: dict[str, str] = {}

    def save(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
        written = store.write(rows)
        folders.update(written)
        return {name: spark.read.schema(SCHEMAS[name]).parquet(folder) for name, folder in written.items()}

    kept = draw_sample(t, save, share, seed)
    store.commit(folders, root, replaces=True)
    listed = [ids.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason") for name, ids in kept.items()]
    return write_and_read(reduce(DataFrame.unionByName, listed), f"{run}/kept")
