"""The dump reader against a plain Python reading of the same statements (test-made text)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from orderclean.plans import loading
from orderclean.schema import DUMP_STATEMENTS_SCHEMA, DUMP_TABLES, SPECS
from orderclean.sources import dump


def _py_fields(tuple_text: str):
    """Split one '(...)' tuple as the database reads it."""
    out, i, s = [], 1, tuple_text
    while i < len(s) - 1:
        while s[i] in " ,\n\t":
            i += 1
        if s[i] == "'":
            j, buf = i + 1, []
            while s[j] != "'":
                if s[j] == "\\":
                    nxt = s[j + 1]
                    buf.append(nxt if nxt in "'\\" else "\\" + nxt)
                    j += 2
                else:
                    buf.append(s[j])
                    j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < len(s) - 1 and s[j] not in ",":
                j += 1
            word = s[i:j].strip()
            out.append(None if word == "NULL" else word)
            i = j
        while i < len(s) - 1 and s[i] in " \n\t":
            i += 1
        if i < len(s) - 1 and s[i] == ",":
            i += 1
    return out


def _quote(v):
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, dt.datetime):
        return "'" + v.strftime("%Y-%m-%d %H:%M:%S") + "'"
    return str(v)


# Made-up customer rows for the test, with quotes, backslashes, commas, brackets and 'NULL' text.
CUSTOMERS = [
    (7, "O'Neil", "Back\\slash", "a,b@x.test", "(555) 01", dt.datetime(2024, 1, 2, 3, 4, 5), "NULL", "Ci;ty\nTwo", 5, None),
    (8, "Zoë", 'say "hi"', "z@x.test", None, None, "Land", "", None, dt.datetime(2025, 9, 15)),
]


def _statements(spark):
    values = ",\n       ".join("(" + ",".join(_quote(v) for v in r) + ")" for r in CUSTOMERS)
    good = f"-- Dumping data\n--\n\nINSERT INTO `Customers`\nVALUES {values};"
    texts = [
        (1, "f.sql", 1, "SET FOREIGN_KEY_CHECKS = 0;"),
        (2, "f.sql", 3, good),
        (2, "f.sql", 3, good),
        (3, "f.sql", 9, "INSERT INTO `Orders`\nVALUES (1,2,'2025-01-01 00:00:00','Pending','2025-01-0"),
        (4, "f.sql", 11, "INSERT INTO `Wishlist` VALUES (1,2);"),
        (5, "f.sql", 12, "INSERT INTO `Payments` VALUES (1,2,'2025-01-01 00:00:00','Card',10.00);"),
        (6, "f.sql", 13, "INSERT INTO `Products` VALUES (1,'p',2,'b',123456789012.34,1,NULL,NULL);"),
        (7, "f.sql", 14, "INSERT INTO `Orders` VALUES (1,2,'2025-02-30 00:00:00','Pending',NULL);"),
        (8, "f.sql", 15, "INSERT INTO `Orders` VALUES (1,2,'2025-02-03 00:00:00','it''s',NULL)"),
    ]
    return spark.createDataFrame(texts, DUMP_STATEMENTS_SCHEMA)


def test_parse_matches_python_reading(spark):
    st = _statements(spark)
    tuples = dump.parse_tuples(st).filter(F.col("statement_id") == 2).orderBy("tuple_no").collect()
    assert [r["tuple_no"] for r in tuples] == [1, 2]
    expected = [_py_fields("(" + ",".join(_quote(v) for v in r) + ")") for r in CUSTOMERS]
    assert [list(r["fields"]) for r in tuples] == expected
    assert tuples[0]["fields"][6] == "NULL" and tuples[1]["fields"][4] is None


def test_typed_rows_round_trip(spark):
    classified = dump.classify_inserts(_statements(spark))
    rows = dump.typed_rows(classified, "customers").orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == CUSTOMERS
    assert dump.typed_rows(classified, "customers").schema == SPECS["customers"].schema


def test_reject_reasons(spark):
    got = {r["statement_id"]: r["reason"] for r in dump.rejected_statements(_statements(spark)).collect()}
    assert got == {3: "incomplete", 4: "unknown_table", 5: "arity", 6: "type", 7: "type", 8: "incomplete"}


def test_load_counts(spark, scratch_dir):
    store = dump.dump_store(spark, scratch_dir)
    counts = {r["table_name"]: tuple(r)[1:] for r in dump.load_dump(store, _statements(spark), "f.sql").collect()}
    assert counts["customers"] == (1, 0, 2)
    assert counts["shop_orders"] == (0, 3, 0)
    assert counts["payments"] == (0, 1, 0)
    assert counts["products"] == (0, 1, 0)
    assert len(counts) == 7
    assert sorted(map(tuple, store.table("customers").collect())) == CUSTOMERS
    assert {(r["statement_id"], r["reason"]) for r in store.table("rejected_statements").collect()} == {(3, "incomplete"), (4, "unknown_table"), (5, "arity"), (6, "type"), (7, "type"), (8, "incomplete")}


def test_later_dumps_append_and_repeated_ones_add_nothing(spark, scratch_dir, monkeypatch):
    store = dump.dump_store(spark, scratch_dir)
    more = [(20, "g.sql", 1, "INSERT INTO `Payments` VALUES (1,2,NULL,'Card',10.00,'USD'),(2,2,NULL,'Card',5,'USD');"), (3, "f.sql", 9, "INSERT INTO `Orders` VALUES (1")]
    first, second = _statements(spark), spark.createDataFrame(more, DUMP_STATEMENTS_SCHEMA)
    dump.load_dump(store, first, "f.sql")

    def broken(*_, **__):
        raise OSError("the connection was lost")

    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", broken)
        with pytest.raises(OSError):
            dump.load_dump(store, second, "g.sql")
    assert store.table("payments").count() == 0
    for expected in (2, 0):
        loaded = dump.load_dump(store, second, "g.sql").agg(F.sum("rows_loaded"), F.sum("statements_rejected")).first()
        assert tuple(loaded) == (expected, 0)
    dump.load_dump(store, first, "f.sql")
    assert [store.table(name).count() for name in ("customers", "payments", "rejected_statements")] == [2, 2, 6]
    assert [c["source"] for c in store.commits()] == ["f.sql", "g.sql"]


def test_upsert_replaces_by_highest_position(spark):
    existing = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, v string")
    loaded = spark.createDataFrame([(5, 1, 1, "x"), (9, 2, 1, "y"), (9, 1, 3, "z")], "statement_id bigint, tuple_no int, id bigint, v string")
    merged, counts = dump.upsert(existing, loaded, "id")
    assert sorted(map(tuple, merged.collect())) == [(1, "y"), (2, "b"), (3, "z")]
    assert tuple(counts.collect()[0]) == (1, 1)
    again, counts2 = dump.upsert(merged, loaded, "id")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert tuple(counts2.collect()[0]) == (0, 2)


def test_money_and_decimal_checks_accept_rounding_but_not_overflow(spark):
    ok = dump._fits(F.lit("99999999.99"), SPECS["payments"].type_of("amount"))
    bad = dump._fits(F.lit("100000000.00"), SPECS["payments"].type_of("amount"))
    row = spark.range(1).select(ok.alias("ok"), bad.alias("bad")).collect()[0]
    assert row["ok"] and not row["bad"]
    assert decimal.Decimal("99999999.99") < 10**8


def test_load_keeps_the_rows_that_were_there(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r["table_name"]: r["rows_loaded"] for r in loading.load_dump_tables(spark, folder, scratch_dir).collect()}
    for name, loaded in counts.items():
        before, after = spark.read.parquet(f"{folder}/{name}.parquet"), dump.dump_store(spark, scratch_dir).table(name)
        assert after.count() == before.count() + loaded
        assert before.exceptAll(after).isEmpty()


def test_dump_files_load_one_after_another(spark, data_dir, scratch_dir):
    """The given dump, dealt out to three files, loads the same rows as in one piece."""
    tables = f"{scratch_dir}/given"
    for name in (*DUMP_TABLES.values(), "dump_statements"):
        rows = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        if name == "dump_statements":
            rows = rows.withColumn("dump_file", F.concat(F.lit("Zz"), F.col("statement_id") % 3))
        rows.write.parquet(f"{tables}/{name}.parquet")
    report = [r.asDict() for r in loading.load_successive_dumps(spark, tables, f"{scratch_dir}/store").collect()]
    whole = {r["table_name"]: r.asDict() for r in loading.load_dump_tables(spark, tables).collect()}
    assert len(report) == 21
    for name, expected in whole.items():
        own = sorted((r for r in report if r["table_name"] == name), key=lambda r: r["dump_file"])
        for count in ("statements_loaded", "statements_rejected", "rows_loaded"):
            assert sum(r[count] for r in own) == expected[count]
        held = spark.read.parquet(f"{tables}/{name}.parquet").count()
        for r in own:
            held += r["rows_loaded"]
            assert r["rows_after"] == held
    again = loading.load_successive_dumps(spark, tables, f"{scratch_dir}/store").collect()
    assert {(r["rows_loaded"], r["statements_rejected"]) for r in again} == {(0, 0)}
    assert {r["rows_after"] for r in again} == {r["rows_after"] for r in report if r["dump_file"] == "Zz2"}


def test_many_dump_files_take_no_more_jobs_than_few(spark, scratch_dir):
    """Each made-up file is a commit of its own; a statement in two files belongs to the first."""
    jobs = {}
    for n in (2, 12):
        rows = [(i, f"{i:02}.sql", 1, f"INSERT INTO `Payments` VALUES ({i},2,NULL,'Card',5,'USD');") for i in range(n)]
        rows += [(0, "01.sql", 1, rows[0][3]), (n, "01.sql", 2, "INSERT INTO `Payments` VALUES (1")]
        store = dump.dump_store(spark, f"{scratch_dir}/{n}")
        spark.sparkContext.setJobGroup(f"dumps {n}", "")
        counts = {r["dump_file"]: tuple(r)[2:] for r in dump.load_dumps(store, spark.createDataFrame(rows, DUMP_STATEMENTS_SCHEMA)).filter("table_name = 'payments'").collect()}
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"dumps {n}"))
        assert counts == {f"{i:02}.sql": (1, int(i == 1), 1) for i in range(n)}
        assert [c["source"] for c in store.commits()] == sorted(counts)
        assert sorted(r[0] for r in store.table("payments").collect()) == list(range(n))
    assert 0 < jobs[12] <= jobs[2] + 2


def test_merging_again_inserts_nothing(spark, data_dir, scratch_dir):
    first = {r["table_name"]: tuple(r)[1:] for r in loading.upsert_dump_batch(spark, f"{data_dir}/odd", scratch_dir).collect()}
    merged = {name: dump.dump_store(spark, scratch_dir).table(name) for name in first}
    second = {r["table_name"]: tuple(r)[1:] for r in loading.upsert_dump_batch(spark, f"{data_dir}/odd", scratch_dir).collect()}
    assert sum(inserted for inserted, _ in first.values()) > 0
    assert second == {name: (0, inserted + replaced) for name, (inserted, replaced) in first.items()}
    for name, before in merged.items():
        after = dump.dump_store(spark, scratch_dir).table(name)
        assert before.exceptAll(after).isEmpty() and after.count() == before.count()


def test_merge_lists_tuples_without_an_id(spark):
    schema = "statement_id long, dump_file string, line_no int, table_name string, target string, tuples array<array<string>>, n_tuples int, reason string"
    rows = [
        (1, "a.sql", 3, "Customers", "customers", [["1", "x", None], [None, "y", None]], 2, None),
        (2, "a.sql", 4, "Customers", "customers", [[None]], 1, "arity"),
    ]
    found = dump.tuples_without_id(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(1, "a.sql", 3, "Customers", "null_id", 2)]
