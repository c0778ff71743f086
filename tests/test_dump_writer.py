"""A written dump, read back by the dump reader, gives the same rows."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from orderclean.plans.loading import export_sql_dump
from orderclean.schema import SPECS
from orderclean.sources import dump
from orderclean.sources.dump_writer import FILE_FOOT, FILE_HEAD, STATEMENTS_PER_FILE, insert_statements, write_dump_files
from orderclean.sources.tables import read_tables


def test_all_tables_come_back(spark, data_dir):
    given = read_tables(spark, f"{data_dir}/odd")
    statements = export_sql_dump(spark, f"{data_dir}/odd")
    assert statements.columns == ["table_name", "statement_no", "statement"]
    assert statements.count() == statements.select("table_name", "statement_no").distinct().count()
    numbered = statements.select(F.xxhash64("table_name", "statement_no").alias("statement_id"), F.lit("f").alias("dump_file"), F.lit(1).alias("line_no"), "statement")
    tuples = dump.parse_tuples(numbered).cache()
    assert tuples.groupBy("statement_id").count().agg(F.max("count")).first()[0] <= 1000
    for name, spec in SPECS.items():
        fields = tuples.filter(F.col("table_name") == (spec.dump_name or "Categories"))
        back = fields.select(*[F.element_at("fields", i + 1).cast(dtype).alias(c) for i, (c, dtype) in enumerate(spec.columns)])
        assert back.count() == given[name].count()
        assert back.exceptAll(given[name]).isEmpty()


def test_statement_text(spark):
    # Made-up payments, with quotes, backslashes and the text NULL.
    rows = [(1, 2, None, "it's\\", Decimal("5"), "NULL"), (2, 2, None, None, Decimal("-0.5"), "a\nb")]
    made = insert_statements(spark.createDataFrame(rows, SPECS["payments"].schema).coalesce(1), SPECS["payments"])
    assert made.first()["statement"] == "INSERT INTO `Payments` VALUES (1,2,NULL,'it\\'s\\\\',5.00,'NULL'),(2,2,NULL,NULL,-0.50,'a\nb');"
    assert insert_statements(made.limit(0).select(*[F.lit(None).cast(t).alias(c) for c, t in SPECS["payments"].columns]), SPECS["payments"]).count() == 0


def test_files_switch_checks_off_and_on(spark, scratch_dir):
    rows = spark.range(450).select(F.lit("T").alias("table_name"), F.col("id").alias("statement_no"), F.concat(F.lit("x"), "id").alias("statement"))
    write_dump_files(rows, f"{scratch_dir}/files")
    found = []
    for folder, _, names in os.walk(f"{scratch_dir}/files"):
        for name in names:
            if name.endswith(".txt"):
                with open(f"{folder}/{name}", encoding="utf-8") as file:
                    lines = file.read().splitlines()
                assert lines[0] == FILE_HEAD and lines[-1] == FILE_FOOT
                found += lines[1:-1]
    assert sorted(found) == sorted(f"x{i}" for i in range(450))


def test_full_files_are_closed_and_statements_stay_in_their_tasks(spark, scratch_dir):
    rows = spark.range(1, numPartitions=1).select(F.lit("T").alias("table_name"), F.explode(F.sequence(F.lit(0), F.lit(2 * STATEMENTS_PER_FILE))).alias("statement_no"))
    write_dump_files(rows.withColumn("statement", F.concat(F.lit("x"), "statement_no")), f"{scratch_dir}/files")
    sizes = []
    for name in os.listdir(f"{scratch_dir}/files"):
        if name.endswith(".txt"):
            with open(f"{scratch_dir}/files/{name}", encoding="utf-8") as file:
                lines = file.read().splitlines()
            assert lines[0] == FILE_HEAD and lines[-1] == FILE_FOOT
            sizes.append(len(lines) - 2)
    assert sorted(sizes) == [1, STATEMENTS_PER_FILE, STATEMENTS_PER_FILE]
    payments = spark.createDataFrame([], SPECS["payments"].schema)
    assert "Exchange" not in insert_statements(payments, SPECS["payments"])._jdf.queryExecution().executedPlan().toString()
