"""Streaming versions of the line de-duplication, the repeated-product audit, the payment
reconciliation and the dump load.

Each ``run_*`` function runs its stream until the available input is consumed
(``availableNow``) and returns the current result table.  Calling it again with the same ``work_dir``
resumes from the checkpoint: rows already consumed are not read again, and batches are idempotent.
A run writes its changes only; ``changelog.compact``, run now and then, folds them into a snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.schema import DUMP_STATEMENTS_SCHEMA, DUMP_TABLES, SPECS
from orderclean.session import cut_lineage
from orderclean.sources import dump
from orderclean.streaming import changelog

LINE_KEYS = ["order_id", "product_id"]
# Files read per micro-batch; a batch's size bounds the work between two commits.
FILES_PER_BATCH = 16


def _run(query_writer, work_dir: str) -> None:
    q = query_writer.option("checkpointLocation", os.path.join(work_dir, "_checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_dedupe_order_items(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep, per (order_id, product_id), the line with the lowest order_item_id as lines stream in.

    The streaming aggregation keeps the best line per pair in its state; each micro-batch emits only
    the pairs whose best line changed, and those are upserted into the change log.
    """
    spec = SPECS["order_items"]
    lines = changelog.stream_table(spark, source, spec.schema, files_per_batch)
    ordered = F.struct(F.col("order_item_id").alias("__order"), *[F.col(c) for c in spec.column_names])
    best = lines.groupBy(*LINE_KEYS).agg(F.min(ordered).alias("__best"))
    changes = best.select(*[F.col(f"__best.{c}").alias(c) for c in spec.column_names])
    log_dir = os.path.join(work_dir, "log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log_dir, batch_id)

    _run(changes.writeStream.outputMode("update").foreachBatch(upsert), work_dir)
    return changelog.read_current(spark, work_dir, spec.schema, LINE_KEYS).select(*spec.column_names)


def run_duplicate_key_audit(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain the count of lines per (order_id, product_id); report pairs held by more than one line."""
    spec = SPECS["order_items"]
    lines = changelog.stream_table(spark, source, spec.schema, files_per_batch)
    counts = lines.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("num_of_duplicates"))
    log_dir = os.path.join(work_dir, "log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log_dir, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), work_dir)
    return changelog.read_current(spark, work_dir, counts.schema, LINE_KEYS).filter(F.col("num_of_duplicates") > 1)


def run_payment_reconciliation(
    spark: SparkSession, items_source: str, payments_source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain per order the line total and the paid total from two streams; report orders where
    they differ or exactly one is missing."""
    items = changelog.stream_table(spark, items_source, SPECS["order_items"].schema, files_per_batch)
    pays = changelog.stream_table(spark, payments_source, SPECS["payments"].schema, files_per_batch)
    money = "decimal(18,2)"
    line_amounts = items.select(
        "order_id",
        (F.col("unit_price") * F.col("quantity")).cast(money).alias("line_amount"),
        F.lit(None).cast(money).alias("paid_amount"),
    )
    paid_amounts = pays.select("order_id", F.lit(None).cast(money).alias("line_amount"), F.col("amount").cast(money).alias("paid_amount"))
    totals = line_amounts.unionByName(paid_amounts).groupBy("order_id").agg(
        F.sum("line_amount").cast(money).alias("order_total"), F.sum("paid_amount").cast(money).alias("paid_total")
    )
    log_dir = os.path.join(work_dir, "log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log_dir, batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), work_dir)
    now = changelog.read_current(spark, work_dir, totals.schema, ["order_id"])
    differs = (
        (F.col("order_total") != F.col("paid_total"))
        | (F.col("order_total").isNull() & F.col("paid_total").isNotNull())
        | (F.col("order_total").isNotNull() & F.col("paid_total").isNull())
    )
    return now.filter(differs).select(
        "order_id",
        "order_total",
        "paid_total",
        (F.col("paid_total") - F.col("order_total")).cast(money).alias("difference"),
    )


COUNTS_SCHEMA = "table_name string, statements_loaded bigint, statements_rejected bigint, rows_loaded bigint"


def run_load_dump(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load dump statements as they stream in, each statement at most once, and count per table.

    The stream's state remembers the statement ids seen, so a batch costs as much as its own rows.
    Accepted tuples are appended to ``work_dir/tables/<table>`` and rejected statements to
    ``work_dir/rejected``, each batch in its own ``batch_id`` partition, beside rows that are already
    there.
    """
    statements = changelog.stream_table(spark, source, DUMP_STATEMENTS_SCHEMA, files_per_batch).dropDuplicates(["statement_id"])
    counts_dir = os.path.join(work_dir, "counts")

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = cut_lineage(dump.classify_inserts(batch))
        for name in DUMP_TABLES.values():
            changelog.write_batch(dump.typed_rows(classified, name), os.path.join(work_dir, "tables", name), batch_id)
        rejected = classified.filter(F.col("reason").isNotNull()).select(
            "statement_id", "dump_file", "line_no", "table_name", "reason"
        )
        changelog.write_batch(rejected, os.path.join(work_dir, "rejected"), batch_id)
        changelog.write_batch(dump.load_counts(classified), counts_dir, batch_id)

    _run(statements.writeStream.foreachBatch(load), work_dir)
    nothing = spark.createDataFrame([(name, 0, 0, 0) for name in DUMP_TABLES.values()], COUNTS_SCHEMA)
    counts = changelog.read_log(spark, counts_dir, nothing.schema).drop("batch_id").unionByName(nothing)
    return counts.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
