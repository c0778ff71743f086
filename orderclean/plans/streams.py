"""Streaming jobs bound to the retail tables: each consumes its tables as streams in a fresh folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderclean.plans.common import table, write_many
from orderclean.schema import DUMP_TABLES
from orderclean.session import new_run_dir
from orderclean.sources.tables import table_path
from orderclean.streaming import jobs


def stream_dedupe_order_items(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated order lines kept current while the lines arrive as a stream."""
    return jobs.run_dedupe_order_items(spark, table_path(root, "order_items"), new_run_dir(spark, "stream_dedupe_order_items"))


def stream_duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """The repeated-product audit of order lines, maintained as lines stream in."""
    return jobs.run_duplicate_key_audit(spark, table_path(root, "order_items"), new_run_dir(spark, "stream_duplicate_key_audit"))


def stream_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose paid total differs from their line total, as lines and payments stream in."""
    return jobs.run_payment_reconciliation(
        spark,
        table_path(root, "order_items"),
        table_path(root, "payments"),
        new_run_dir(spark, "stream_payment_reconciliation"),
    )


def stream_load_dump(spark: SparkSession, root: str) -> DataFrame:
    """The dump appended to the seven tables as a stream of statements, each at most once, with per-table counts.

    The tables are first copied to this run's folder, as the batch before the first, so the given ones stay
    as they are.
    """
    run = new_run_dir(spark, "stream_load_dump")
    write_many([(table(spark, root, name), f"{run}/tables/{name}/batch_id=-1") for name in DUMP_TABLES.values()])
    return jobs.run_load_dump(spark, table_path(root, "dump_statements"), run)
