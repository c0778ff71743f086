"""Streaming jobs consume their input in several micro-batches, survive a restart from their
checkpoint, and end equal to the batch jobs over the whole input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderclean.operators.duplicates import find_duplicates, keep_first
from orderclean.operators.reconcile import order_totals
from orderclean.schema import DUMP_STATEMENTS_SCHEMA, SPECS
from orderclean.sources import dump
from orderclean.sources.tables import read_table
from orderclean.streaming import changelog, jobs


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, later-numbered rows first, so lines arrive out of order."""
    ordered = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        ordered.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def _stage(spark, src_parts, dest, upto):
    """Copy the first ``upto`` partial folders' files into the streamed folder."""
    os.makedirs(dest, exist_ok=True)
    for i, part in enumerate(src_parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = os.path.join(dest, f"{i}-{name}")
                if not os.path.exists(target):
                    with open(os.path.join(part, name), "rb") as fin, open(target, "wb") as fout:
                        fout.write(fin.read())


def test_dedupe_stream_resumes_and_matches_batch(spark, data_dir, scratch_dir):
    items = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_items")
    parts = _split_into_files(items, os.path.join(scratch_dir, "src"), 4)
    source = os.path.join(scratch_dir, "stream_in")
    work = os.path.join(scratch_dir, "work")
    _stage(spark, parts, source, 2)
    jobs.run_dedupe_order_items(spark, source, work, files_per_batch=1)
    first_log = os.listdir(os.path.join(work, "log"))
    schema, keys = SPECS["order_items"].schema, ["order_id", "product_id"]
    changelog.compact(spark, work, schema, keys)
    _stage(spark, parts, source, 4)
    got = jobs.run_dedupe_order_items(spark, source, work, files_per_batch=1)
    expected = keep_first(items, ["order_id", "product_id"], "order_item_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    # The second run adds its own changes to the log and rewrites nothing.
    assert set(first_log) < set(os.listdir(os.path.join(work, "log"))) and len(os.listdir(os.path.join(work, "snapshots"))) == 1


def test_duplicate_audit_and_reconciliation_streams(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    items = read_table(spark, folder, "order_items")
    pays = read_table(spark, folder, "payments")
    item_parts = _split_into_files(items, os.path.join(scratch_dir, "isrc"), 3)
    pay_parts = _split_into_files(pays, os.path.join(scratch_dir, "psrc"), 3)
    isrc, psrc = os.path.join(scratch_dir, "items_in"), os.path.join(scratch_dir, "pays_in")
    _stage(spark, item_parts, isrc, 3)
    _stage(spark, pay_parts, psrc, 3)
    audit = jobs.run_duplicate_key_audit(spark, isrc, os.path.join(scratch_dir, "audit"))
    expected = find_duplicates(items, ["order_id", "product_id"])
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, expected.collect()))

    recon = jobs.run_payment_reconciliation(spark, isrc, psrc, os.path.join(scratch_dir, "recon"))
    totals = order_totals(items).select("order_id", "order_total")
    paid = pays.groupBy("order_id").agg(F.sum("amount").cast("decimal(18,2)").alias("paid_total"))
    both = totals.join(paid, "order_id", "full")
    differs = both.filter(
        (F.col("order_total") != F.col("paid_total")) | (F.col("order_total").isNull() != F.col("paid_total").isNull())
    )
    assert recon.count() == differs.count()
    assert recon.join(differs, "order_id", "left_anti").count() == 0


def test_dump_stream_loads_each_statement_once(spark, data_dir, scratch_dir):
    st = read_table(spark, os.path.join(data_dir, "sf0.001"), "dump_statements")
    parts = _split_into_files(st, os.path.join(scratch_dir, "src"), 3)
    source = os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    _stage(spark, parts, source, 1)
    jobs.run_load_dump(spark, source, work)
    _stage(spark, parts, source, 3)
    # A copy of every statement arrives again later; it must not load twice.
    st.write.parquet(os.path.join(scratch_dir, "again"))
    _stage(spark, [os.path.join(scratch_dir, "again")], os.path.join(source), 1)
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.run_load_dump(spark, source, work).collect()}
    expected = {r["table_name"]: tuple(r)[1:] for r in dump.load_counts(dump.classify_inserts(st)).collect()}
    assert got == expected
    loaded = spark.read.schema(SPECS["order_items"].schema).parquet(os.path.join(work, "tables", "order_items"))
    classified = dump.classify_inserts(spark.createDataFrame(st.collect(), DUMP_STATEMENTS_SCHEMA))
    assert loaded.count() == dump.typed_rows(classified, "order_items").count()
