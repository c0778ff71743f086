"""Personal data is replaced, while joins and duplicate audits find the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderclean.operators.duplicates import AUDITS_BY_NAME
from orderclean.operators.graph import identity_clusters
from orderclean.operators.pseudonyms import pseudonymise, replacements
from orderclean.plans.publishing import PERSONAL_COLUMNS, SCHEMAS, pseudonymise_database
from orderclean.sources.store import TableStore
from orderclean.sources.tables import read_tables


def test_spellings_stay_apart_as_the_database_tells_them(spark):
    # Made-up names.
    names = ["Ana", "ANA", "Ána", "ana ", "Bo", "Bo", None, "", " "]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    found = {r["id"]: r["name"] for r in pseudonymise(rows, ("name",), "s").collect()}
    assert found[6] is None and found[7] == "" and found[4] == found[5]
    assert len({found[i] for i in (0, 1, 2)}) == 3 and len({found[i].lower() for i in (0, 1, 2)}) == 1
    assert len({found[i].lower() for i in (0, 3, 4, 8)}) == 4
    again, other = ({r["id"]: r["name"] for r in pseudonymise(rows, ("name",), secret).collect()} for secret in ("s", "t"))
    assert again == found and not set(other.values()) & (set(found.values()) - {None, ""})
    assert replacements(rows.limit(0), "name", "s").count() == 0


def test_rows_with_one_spelling_each_stay_where_they_lie(spark):
    text = "CASE WHEN id < 2 THEN 'Ana' WHEN id = 2 THEN 'ANA' WHEN id = 3 THEN '' WHEN id > 4 THEN sha1(string(id)) END"
    rows = spark.range(0, 20000, 1, 4).selectExpr("id", f"{text} AS name")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        made = pseudonymise(rows, ("name",), "s")
        plan = made._jdf.queryExecution().executedPlan().toString()
        found = {r["id"]: r["name"] for r in made.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert len(found) == 20000 and found[0] == found[1] != found[2] and found[0].lower() == found[2].lower()
    assert found[3] == "" and found[4] is None and len(set(found.values())) == 19999
    everything = {r["value"]: r["replacement"] for r in replacements(rows, "name", "s").collect()}
    assert all(found[r["id"]] == everything[r["name"]] for r in rows.filter("name <> ''").collect())


def test_audits_find_the_same_customers(spark, data_dir, scratch_dir):
    given = read_tables(spark, f"{data_dir}/odd")
    customers = pseudonymise_database(spark, f"{data_dir}/odd", "secret", scratch_dir)
    shared = TableStore(spark, scratch_dir, SCHEMAS).tables()
    assert customers.schema == given["customers"].schema
    clusters = lambda df: sorted(map(tuple, identity_clusters(df).collect()))
    assert clusters(customers) == clusters(given["customers"])
    for audit in ("dup_customer_email", "dup_customer_phone"):
        counts = lambda t: sorted(r["num_of_duplicates"] for r in AUDITS_BY_NAME[audit].run(t).collect())
        assert counts(shared) == counts(given)
    for name, df in given.items():
        personal = PERSONAL_COLUMNS.get(name, ())
        others = [c for c in df.columns if c not in personal]
        assert shared[name].count() == df.count() and shared[name].select(others).exceptAll(df.select(others)).isEmpty()
        for c in personal:
            texts = lambda t: t.filter(F.col(c) != "").select(F.lower(c).alias("text")).distinct()
            assert texts(shared[name]).join(texts(df), "text").isEmpty()
            assert shared[name].select(c).distinct().count() == df.select(c).distinct().count()
