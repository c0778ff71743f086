"""Loading jobs: the SQL dump, the catalog, and cleaned tables written only when their checks pass."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderclean.operators import duplicates as D
from orderclean.operators import reconcile as M
from orderclean.plans.common import row_counts, table, tables, write_and_read, write_many
from orderclean.schema import DUMP_TABLES, SPECS
from orderclean.session import cut_lineage, new_run_dir
from orderclean.sources import catalog, dump, dump_writer
from orderclean.sources.store import TableStore
from orderclean.sources.tables import table_path


def parse_dump_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Every tuple of every complete INSERT of the dump, with its values as text."""
    return dump.parse_tuples(table(spark, root, "dump_statements"))


def dump_rejects(spark: SparkSession, root: str) -> DataFrame:
    """INSERT statements a load must reject, with the first reason that applies."""
    return dump.rejected_statements(table(spark, root, "dump_statements"))


def dump_store_of(spark: SparkSession, root: str, target: str) -> TableStore:
    """The store at ``target``; a new one begins with the given tables, which are read where they lie."""
    store = dump.dump_store(spark, target)
    if not store.commits():
        store.commit({name: table_path(root, name) for name in DUMP_TABLES.values()}, root)
    return store


def load_dump_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the dump's accepted rows to the seven tables and count statements and rows per table.

    ``target`` is the store of the tables, by default a new one of this run that begins with the given
    rows; the given files stay as they are.  Rejected statements are kept there with their reason.
    """
    run = new_run_dir(spark, "load_dump_tables")
    store = dump_store_of(spark, root, target or f"{run}/tables")
    return write_and_read(dump.load_dump(store, table(spark, root, "dump_statements"), root), f"{run}/counts")


def load_successive_dumps(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every dump file in order of its name, each by a commit of its own, into one set of tables.

    ``target`` is the store of the tables, by default a new one that begins with the given rows.  Dumps
    loaded there before add nothing.  Reports, per dump and table, the statements and rows loaded and the
    rows that the table then holds.
    """
    run = new_run_dir(spark, "load_successive_dumps")
    store = dump_store_of(spark, root, target or f"{run}/tables")
    held = write_and_read(row_counts({t: store.table(t) for t in DUMP_TABLES.values()}, "held"), f"{run}/held")
    loaded = dump.load_dumps(store, table(spark, root, "dump_statements"))
    so_far = F.sum("rows_loaded").over(Window.partitionBy("table_name").orderBy("dump_file"))
    return write_and_read(loaded.join(held, "table_name").select(*loaded.columns, (F.col("held") + so_far).alias("rows_after")), f"{run}/counts")


def upsert_dump_batch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the dump's accepted rows into the seven tables by id and count inserted and replaced ids.

    ``target`` is the store of the tables, by default a new one of this run that begins with the given
    rows; all merged tables replace the earlier ones together, and merging again into the same store inserts
    nothing.  Rejected statements, and single tuples without an id, are listed in the run's ``rejected`` table.
    """
    run = new_run_dir(spark, "upsert_dump_batch")
    store = dump_store_of(spark, root, target or f"{run}/tables")
    classified = write_and_read(dump.classify_inserts(table(spark, root, "dump_statements")), f"{run}/classified")
    statements = classified.filter(F.col("reason").isNotNull()).select(
        "statement_id", "dump_file", "line_no", "table_name", "reason", F.lit(None).cast("int").alias("tuple_no")
    )
    write_many([(statements.unionByName(dump.tuples_without_id(classified)), f"{run}/rejected")])
    names = list(DUMP_TABLES.values())
    before = {name: store.table(name) for name in names}

    def merge(name: str):
        return dump.upsert(before[name], dump.typed_rows(classified, name, keep_position=True), SPECS[name].key)

    # Each table's merge is independent; their batch-sized steps run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        results = dict(zip(names, pool.map(merge, names)))
    store.commit(store.write({name: merged for name, (merged, _) in results.items()}), run, replaces=True)
    counts = [counted.select(F.lit(name).alias("table_name"), "rows_inserted", "rows_replaced") for name, (_, counted) in results.items()]
    return write_and_read(reduce(DataFrame.unionByName, counts), f"{run}/counts")


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the retail database and register the eight raw tables with their declared types."""
    return catalog.create_tables(spark, tables(spark, root, *SPECS))


def dedupe_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with one line per product within an order (the lowest line id), written out."""
    deduped = D.keep_first(table(spark, root, "order_items"), ["order_id", "product_id"], "order_item_id")
    return write_and_read(deduped, f"{new_run_dir(spark, 'dedupe_order_items')}/order_items")


def fix_payment_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Payments with each amount set to its order's line total, written out."""
    t = tables(spark, root, "payments", "shop_orders", "order_items")
    fixed = M.fix_payment_amounts(t["payments"], t["shop_orders"], t["order_items"])
    return write_and_read(fixed, f"{new_run_dir(spark, 'fix_payment_amounts')}/payments")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate order lines, then set payments to the de-duplicated totals; list changed payments.

    Both cleaned tables are written; payments carry their old amount along until the changes are listed.
    """
    t = tables(spark, root, "order_items", "payments", "shop_orders")
    run = new_run_dir(spark, "clean_orders")
    deduped = write_and_read(D.keep_first(t["order_items"], ["order_id", "product_id"], "order_item_id"), f"{run}/order_items")
    payments = t["payments"].withColumn("old_amount", F.col("amount"))
    fixed = cut_lineage(M.fix_payment_amounts(payments, t["shop_orders"], deduped))
    write_and_read(fixed.drop("old_amount"), f"{run}/payments")
    return M.changed_payments(fixed)


def write_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned order lines and payments to new locations only if their checks pass."""
    t = tables(spark, root, "order_items", "payments", "shop_orders")
    run = new_run_dir(spark, "write_cleaned")
    deduped = D.keep_first(t["order_items"], ["order_id", "product_id"], "order_item_id")

    def items_check(df: DataFrame) -> DataFrame:
        by_pair = D.find_duplicates(df, ["order_id", "product_id"]).select(F.lit(1).alias("found"))
        by_id = D.find_duplicates(df, ["order_item_id"]).select(F.lit(1).alias("found"))
        return by_pair.unionByName(by_id)

    items_failed, items_written = catalog.write_if_clean(deduped, items_check, f"{run}/order_items")
    final_items = spark.read.parquet(f"{run}/order_items") if items_written else deduped
    fixed = M.fix_payment_amounts(t["payments"], t["shop_orders"], final_items)

    def payments_check(df: DataFrame) -> DataFrame:
        return M.payment_differences(t["shop_orders"], final_items, df)

    pay_failed, pay_written = catalog.write_if_clean(fixed, payments_check, f"{run}/payments")
    if pay_written and payments_check(spark.read.parquet(f"{run}/payments")).count():
        raise RuntimeError(f"the payments at {run}/payments differ from those that were checked")
    rows = [("order_items", items_failed, items_written), ("payments", pay_failed, pay_written)]
    return spark.createDataFrame(rows, "table_name string, failed_checks bigint, written boolean")


def export_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    """All eight tables as INSERT statements, also written as dump files that the shop's database can load."""
    run = new_run_dir(spark, "export_sql_dump")
    statements = write_and_read(dump_writer.dump_statements(tables(spark, root, *SPECS)), f"{run}/statements")
    dump_writer.write_dump_files(statements, f"{run}/files")
    return statements
