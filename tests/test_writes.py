"""Jobs that write: catalog tables round-trip and replace on rerun, checked writes never overwrite,
and quarantine splits obey their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderclean.operators import constraints as K
from orderclean.operators.duplicates import find_duplicates
from orderclean.plans import audits, loading
from orderclean.schema import SPECS
from orderclean.sources import catalog
from orderclean.sources.tables import read_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_create_tables_round_trip_and_rerun(spark, folder):
    t = read_tables(spark, folder)
    first = {r["table_name"]: r["row_count"] for r in catalog.create_tables(spark, t, "retail_test").collect()}
    second = {r["table_name"]: r["row_count"] for r in catalog.create_tables(spark, t, "retail_test").collect()}
    for name, df in t.items():
        assert first[name] == second[name] == df.count()
        stored = spark.table(f"retail_test.{name}")
        assert stored.schema == SPECS[name].schema
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0


def test_write_if_clean_refuses_failures_and_existing_targets(spark, scratch_dir):
    df = spark.createDataFrame([(1, 1), (2, 1)], "order_item_id bigint, order_id bigint")
    failed, written = catalog.write_if_clean(df, lambda d: find_duplicates(d, ["order_id"]), f"{scratch_dir}/a")
    assert (failed, written) == (1, False) and not os.path.exists(f"{scratch_dir}/a")
    assert os.listdir(scratch_dir) == []
    failed, written = catalog.write_if_clean(df, lambda d: find_duplicates(d, ["order_item_id"]), f"{scratch_dir}/b")
    assert (failed, written) == (0, True)
    with pytest.raises(Exception):
        catalog.write_if_clean(df, lambda d: find_duplicates(d, ["order_item_id"]), f"{scratch_dir}/b")


def test_write_cleaned_writes_both(spark, folder):
    got = {r["table_name"]: (r["failed_checks"], r["written"]) for r in loading.write_cleaned(spark, folder).collect()}
    assert got == {"order_items": (0, True), "payments": (0, True)}


def test_quarantine_laws(spark, folder):
    t = read_tables(spark, folder)
    flagged = K.quarantine(t)
    counts = {r["table_name"]: r for r in audits.quarantine_invalid_rows(spark, folder).collect()}
    clean = {}
    for name, df in flagged.items():
        c = df.filter(~F.col("quarantined")).select(*SPECS[name].column_names)
        clean[name] = c
        assert counts[name]["rows_in"] == t[name].count()
        assert counts[name]["rows_clean"] + counts[name]["rows_quarantined"] == t[name].distinct().count()
        key = SPECS[name].key
        assert c.groupBy(key).count().filter("count > 1").count() == 0
    again = K.quarantine(clean)
    for name, df in again.items():
        held_rules = df.filter(F.col("quarantined")).select(F.explode("rules").alias("r")).distinct().collect()
        assert {r["r"] for r in held_rules} <= {"foreign_key"}
