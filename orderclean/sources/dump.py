"""Reading a SQL dump of the shop's database as Spark jobs.

A dump arrives as a table of statements (``statement_id``, ``dump_file``, ``line_no``,
``statement``).  Each statement is parsed on the executors with Java regular expressions: no
statement text passes through Python, and a statement is the unit of work, so the dump spreads over
as many tasks as it has statements.

Grammar accepted for an INSERT, after leading ``--`` comment and blank lines::

    INSERT INTO `Table` VALUES (v, v, ...), (v, ...), ... ;

A value is a single-quoted string (``\\'`` and ``\\\\`` stand for ``'`` and ``\\``; commas, brackets,
double quotes and line breaks inside are kept) or a bare word such as a number or ``NULL``.  A bare
NULL is a null; the quoted ``'NULL'`` is text.  A statement that does not match the whole grammar
(an unclosed quote or bracket, or no final ``;``) is incomplete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.schema import DUMP_TABLES, SPECS, TableSpec
from orderclean.session import cut_lineage
from orderclean.sources.batch import append_rows
from orderclean.sources.store import TableStore

# Regular expressions (Java syntax).  Possessive quantifiers keep matching linear on long strings.
LEADING_COMMENTS = r"^(?:[ \t]*+(?:--[^\n]*+)?\r?\n)*+"
QUOTED = r"'(?:[^'\\]++|\\.)*+'"
BARE = r"[^,'()\s]++"
FIELD = f"(?:{QUOTED}|{BARE})"
TUPLE = rf"\(\s*+{FIELD}(?:\s*+,\s*+{FIELD})*+\s*+\)"
INSERT_HEAD = r"^INSERT\s++INTO\s++`?([^`\s(]++)`?"
COMPLETE_INSERT = rf"(?s)^INSERT\s++INTO\s++`?[^`\s(]++`?\s++VALUES\s*+{TUPLE}(?:\s*+,\s*+{TUPLE})*+\s*+;\s*+$"
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# What a store of loaded tables knows about statements.
LEDGER = {
    "taken_statements": T.StructType([T.StructField("statement_id", T.LongType())]),
    "rejected_statements": T.StructType(
        [
            T.StructField("statement_id", T.LongType()),
            T.StructField("dump_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
}

REJECT_REASONS = ("incomplete", "unknown_table", "arity", "type")


def _unquote(field: Column) -> Column:
    """A raw field as its value: quotes removed and escapes read, bare NULL as null."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    unescaped = F.regexp_replace(inner, r"\\(['\\\\])", "$1")
    return F.when(field == "NULL", F.lit(None).cast("string")).when(field.startswith("'"), unescaped).otherwise(field)


def statement_parts(statements: DataFrame) -> DataFrame:
    """Distinct statements with their INSERT body, target name and completeness.

    Adds ``body`` (text after leading comments), ``is_insert``, ``table_name`` (as written, without
    backquotes) and ``complete``.
    """
    distinct = statements.dropDuplicates(["statement_id"])
    body = F.regexp_replace(F.col("statement"), LEADING_COMMENTS, "")
    with_body = distinct.withColumn("body", body)
    return with_body.select(
        "*",
        F.col("body").rlike(r"^INSERT\s").alias("is_insert"),
        F.nullif(F.regexp_extract(F.col("body"), INSERT_HEAD, 1), F.lit("")).alias("table_name"),
        F.col("body").rlike(COMPLETE_INSERT).alias("complete"),
    )


def _tuples(body: Column) -> Column:
    """Array of tuples, each an array of values, of a complete INSERT body."""
    values_part = F.regexp_replace(body, r"(?s)^INSERT\s++INTO\s++`?[^`\s(]++`?\s++VALUES", "")
    raw_tuples = F.regexp_extract_all(values_part, F.lit(TUPLE), 0)
    return F.transform(raw_tuples, lambda t: F.transform(F.regexp_extract_all(t, F.lit(FIELD), 0), _unquote))


def parse_tuples(statements: DataFrame) -> DataFrame:
    """One row per tuple of every complete INSERT: statement_id, tuple_no (from 1), table_name, fields."""
    parts = statement_parts(statements).filter(F.col("is_insert") & F.col("complete"))
    exploded = parts.select("statement_id", "table_name", F.posexplode(_tuples(F.col("body"))).alias("pos", "fields"))
    return exploded.select(
        "statement_id", (F.col("pos") + 1).cast("int").alias("tuple_no"), "table_name", "fields"
    )


def _fits(value: Column, dtype: T.DataType) -> Column:
    """True if a value (text, or NULL for a bare NULL) fits a column of ``dtype``."""
    if isinstance(dtype, T.TimestampNTZType):
        ok = value.rlike(INSTANT_TEXT) & value.try_cast("timestamp_ntz").isNotNull()
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.DecimalType)):
        ok = value.try_cast(dtype).isNotNull()
    else:
        ok = F.lit(True)
    return value.isNull() | F.coalesce(ok, F.lit(False))


def _tuple_checks(spec: TableSpec, tuples: Column) -> tuple[Column, Column]:
    """(some tuple has the wrong length, some value does not fit) for tuples aimed at ``spec``."""
    n = len(spec.columns)
    bad_arity = F.exists(tuples, lambda t: F.size(t) != n)

    def tuple_fits(t: Column) -> Column:
        return reduce(lambda a, b: a & b, [_fits(F.element_at(t, i + 1), dt) for i, (_, dt) in enumerate(spec.columns)])

    bad_type = F.exists(tuples, lambda t: ~tuple_fits(t))
    return bad_arity, bad_type


def classify_inserts(statements: DataFrame) -> DataFrame:
    """Every distinct INSERT statement with its verdict.

    Columns: statement_id, dump_file, line_no, table_name, target (the table it loads into, NULL if
    unknown), tuples (parsed, for complete statements), n_tuples, reason (NULL if accepted, else the
    first of incomplete, unknown_table, arity, type).
    """
    parts = statement_parts(statements).filter(F.col("is_insert"))
    mapping = F.create_map(*[x for k, v in DUMP_TABLES.items() for x in (F.lit(k), F.lit(v))])
    target = F.element_at(mapping, F.col("table_name"))
    tuples = F.when(F.col("complete"), _tuples(F.col("body")))
    staged = parts.select(
        "statement_id", "dump_file", "line_no", "table_name", "complete", target.alias("target"), tuples.alias("tuples")
    )
    arity = F.lit(False)
    types = F.lit(False)
    for dump_name, name in DUMP_TABLES.items():
        bad_arity, bad_type = _tuple_checks(SPECS[name], F.col("tuples"))
        arity = F.when(F.col("target") == name, bad_arity).otherwise(arity)
        types = F.when(F.col("target") == name, bad_type).otherwise(types)
    reason = (
        F.when(~F.col("complete"), F.lit("incomplete"))
        .when(F.col("target").isNull(), F.lit("unknown_table"))
        .when(arity, F.lit("arity"))
        .when(types, F.lit("type"))
    )
    return staged.select(
        "statement_id",
        "dump_file",
        "line_no",
        "table_name",
        "target",
        "tuples",
        F.coalesce(F.size("tuples"), F.lit(0)).alias("n_tuples"),
        reason.alias("reason"),
    )


def rejected_statements(statements: DataFrame) -> DataFrame:
    """INSERT statements a load must reject, with the reason."""
    return classify_inserts(statements).filter(F.col("reason").isNotNull()).select(
        "statement_id", "dump_file", "line_no", "table_name", "reason"
    )


def typed_rows(classified: DataFrame, name: str, keep_position: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The accepted tuples aimed at table ``name`` as typed rows in the table's column order, columns ``keep`` first."""
    spec = SPECS[name]
    accepted = classified.filter(F.col("reason").isNull() & (F.col("target") == name))
    exploded = accepted.select(*keep, "statement_id", F.posexplode("tuples").alias("pos", "fields"))
    cols = [F.element_at(F.col("fields"), i + 1).try_cast(dt).alias(c) for i, (c, dt) in enumerate(spec.columns)]
    if keep_position:
        cols = [F.col("statement_id"), (F.col("pos") + 1).cast("int").alias("tuple_no")] + cols
    return exploded.select(*keep, *cols)


def tuples_without_id(classified: DataFrame) -> DataFrame:
    """Tuples of accepted statements whose id, the first field, is null: no merge by id can place them."""
    accepted = classified.filter(F.col("reason").isNull())
    exploded = accepted.select("statement_id", "dump_file", "line_no", "table_name", "target", F.posexplode("tuples").alias("pos", "fields"))
    missing = F.lit(False)
    for name in DUMP_TABLES.values():
        typed = F.element_at(F.col("fields"), 1).try_cast(SPECS[name].columns[0][1])
        missing = F.when(F.col("target") == name, typed.isNull()).otherwise(missing)
    return exploded.filter(missing).select(
        "statement_id", "dump_file", "line_no", "table_name", F.lit("null_id").alias("reason"), (F.col("pos") + 1).cast("int").alias("tuple_no")
    )


def load_counts(classified: DataFrame, dumps: DataFrame | None = None) -> DataFrame:
    """Per target table (all seven): statements_loaded, statements_rejected, rows_loaded.

    With ``dumps``, a table of dump files, the same for each of them.
    """
    by = [] if dumps is None else dumps.columns
    known = classified.filter(F.col("target").isNotNull()).withColumnRenamed("table_name", "written_as").withColumnRenamed("target", "table_name")
    counted = known.groupBy(*by, "table_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("statements_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("statements_rejected"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n_tuples")).otherwise(0)).alias("rows_loaded"),
    )
    names = classified.sparkSession.createDataFrame([(n,) for n in DUMP_TABLES.values()], "table_name string")
    joined = (names if dumps is None else dumps.crossJoin(names)).join(counted, [*by, "table_name"], "left")
    return joined.select(
        *by,
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("statements_loaded", "statements_rejected", "rows_loaded")],
    )


def dump_store(spark: SparkSession, root: str) -> TableStore:
    """The seven tables a dump loads into, with the statements loaded so far and those rejected."""
    return TableStore(spark, root, {name: SPECS[name].schema for name in DUMP_TABLES.values()} | LEDGER)


def _new_statements(store: TableStore, statements: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The classified INSERTs that no earlier run has taken, written once, and their rows for the ledger.

    A statement is taken at most once, whatever became of it: a repeated dump neither appends rows nor
    rejects anything again.
    """
    taken = store.table("taken_statements")
    written = store.write({"classified": classify_inserts(statements.join(taken, "statement_id", "left_anti"))})
    classified = store.spark.read.parquet(written["classified"])
    rejected = classified.filter("reason is not null").select(*LEDGER["rejected_statements"].names)
    return classified, {"taken_statements": classified.select("statement_id"), "rejected_statements": rejected}


def load_dump(store: TableStore, statements: DataFrame, source: str) -> DataFrame:
    """Append the accepted tuples of new statements to the store's tables, and count them per table.

    All tables and the ledger change in one commit, so a load that broke off has changed nothing and is
    completed by running it again.
    """
    classified, ledger = _new_statements(store, statements)
    if not classified.isEmpty():
        append_rows(store, {name: typed_rows(classified, name) for name in DUMP_TABLES.values()} | ledger, source)
    return load_counts(classified)


def load_dumps(store: TableStore, statements: DataFrame) -> DataFrame:
    """Append every dump file to the store in order of its name, each by a commit of its own; counts per file and table.

    All files are parsed and written together, so that many small ones cost no more than a large one.  Each
    file's rows lie in folders of their own.  A statement that several files hold belongs to the first.
    """
    files = sorted((r["dump_file"] for r in statements.select("dump_file").distinct().collect()), key=lambda name: name.encode())
    dumps = store.spark.createDataFrame(list(enumerate(files)), "dump_no int, dump_file string")
    first = statements.groupBy("statement_id").agg(F.min(F.struct("dump_file", "line_no", "statement")).alias("s")).select("statement_id", "s.*")
    taken = store.table("taken_statements")
    found = classify_inserts(first.join(taken, "statement_id", "left_anti")).join(F.broadcast(dumps), "dump_file")
    # Neighbouring statements stay together: a task then writes to the folders of few dumps.
    written = store.write({"classified": found.repartitionByRange("dump_no", "statement_id")})
    classified = store.spark.read.parquet(written["classified"])

    rejected = classified.filter("reason is not null").select("dump_no", *LEDGER["rejected_statements"].names)
    rows = {name: typed_rows(classified, name, keep=("dump_no",)) for name in DUMP_TABLES.values()}
    folders = store.write(rows | {"taken_statements": classified.select("dump_no", "statement_id"), "rejected_statements": rejected}, partition_by=["dump_no"])
    parts = classified.groupBy("dump_no").agg(
        F.collect_set(F.when(F.col("reason").isNull() & (F.col("n_tuples") > 0), F.col("target"))).alias("filled"), F.count("reason").alias("rejected")
    )
    changes = []
    for part in sorted(parts.collect(), key=lambda part: part["dump_no"]):
        names = ["taken_statements", *part["filled"], *(["rejected_statements"] if part["rejected"] else [])]
        changes.append(({name: f"{folders[name]}/dump_no={part['dump_no']}" for name in names}, files[part["dump_no"]]))
    store.commit_each(changes)
    return load_counts(classified, dumps.select("dump_file"))


def upsert(existing: DataFrame, loaded: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``loaded`` rows (with statement_id, tuple_no) into ``existing`` by ``key``.

    Among loaded rows sharing an id, the highest (statement_id, tuple_no) wins.  A winner replaces
    every existing row of its id with one row, or is inserted.  Returns (merged table, counts with
    rows_inserted and rows_replaced).
    """
    cols = existing.columns
    ranked = F.struct(F.col("statement_id"), F.col("tuple_no"), *[F.col(c) for c in cols])
    winners = loaded.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("__w"))
    winners = winners.select(*[F.col(f"__w.{c}").alias(c) for c in cols])
    existing_ids = existing.select(key).distinct().withColumn("__exists", F.lit(True))
    # The winners are the size of the batch, not of the table: materialise them once so that the
    # merge and the counts share one computation.
    flagged = cut_lineage(winners.join(existing_ids, key, "left"))
    counts = flagged.agg(
        F.count(F.when(F.col("__exists").isNull(), 1)).alias("rows_inserted"),
        F.count(F.when(F.col("__exists"), 1)).alias("rows_replaced"),
    )
    kept = existing.join(flagged.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(flagged.select(*cols)), counts
