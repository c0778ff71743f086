"""The schema's integrity rules as audit jobs, and deletes that honour the foreign keys.

Parquet tables cannot enforce keys, uniqueness, NOT NULL, foreign keys, allowed values, ranges or
lengths, so each rule is a job that returns its violations as rows of
``(table_name, rule, column_name, row_key)``, where ``row_key`` is the row's id as plain digits.
An empty result is a pass.  The rules are read from ``orderclean.schema``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key, id_text
from orderclean.schema import SPECS, TableSpec
from orderclean.session import new_run_dir
from orderclean.sources.writes import write_and_read

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]
MONEY_LIMIT = 10**8  # decimal(10,2) holds absolute values below 10^8
IDS_PER_TASK = 1_000_000
ROWS_PER_TASK = 250_000  # of whole rows


def _violations(spec: TableSpec, df: DataFrame, rule: str, column: Column | str) -> DataFrame:
    col = F.lit(column) if isinstance(column, str) else column
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        col.alias("column_name"),
        id_text(spec.key).alias("row_key"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The number of rows of each table, counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    return {r["name"]: r["n"] for r in union_all(parts).collect()}


def check_primary_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS, sizes: dict[str, int] | None = None) -> DataFrame:
    """Ids that are NULL or held by more than one row (exact copies included).

    ``sizes`` are the tables' numbers of rows, counted here if not given.
    """
    sizes = sizes or count_rows({name: tables[name] for name in specs})
    parts = []
    for name, spec in specs.items():
        counted = deal_by_id(tables[name].select(spec.key), spec.key, IDS_PER_TASK, sizes[name]).groupBy(spec.key).agg(F.count(F.lit(1)).alias("__n"))
        bad = counted.filter((F.col("__n") > 1) | F.col(spec.key).isNull())
        parts.append(_violations(spec, bad, "primary_key", spec.key))
    return union_all(parts)


def check_unique_email(customers: DataFrame) -> DataFrame:
    """Customers whose email equals, as the database compares text, the email of another customer id."""
    spec = SPECS["customers"]
    pairs = (
        customers.filter(F.col("email").isNotNull())
        .select("customer_id", db_text_key("email").alias("__email"))
        .distinct()
    )
    shared = pairs.groupBy("__email").agg(F.count(F.lit(1)).alias("__ids")).filter(F.col("__ids") > 1)
    clashing = pairs.join(shared.select("__email"), "__email", "left_semi").select("customer_id").distinct()
    return _violations(spec, clashing, "unique", "email")


def check_not_null(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """NULLs in required columns other than the ids; one scan per table."""
    parts = []
    for name, spec in specs.items():
        if not spec.required:
            continue
        # A cheap row filter (pushed to the scan) keeps only rows with some NULL before they are
        # expanded into one row per NULL column.
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
        exploded = tables[name].filter(any_null).select(spec.key, F.explode(nulls).alias("__col"))
        parts.append(_violations(spec, exploded, "not_null", F.col("__col")))
    return union_all(parts).distinct()


def deal_by_id(rows: DataFrame, id_col: str, per_task: int = IDS_PER_TASK, size: int | None = None) -> DataFrame:
    """``rows`` with equal ids together, in a number of tasks that follows from the number of rows.

    Ids compress so well that their size in bytes says little about the memory they need.  A ``size`` that
    the rows do not exceed saves counting them, for which all that leads to them would run once more.
    """
    return rows.repartition((rows.count() if size is None else size) // per_task + 1, id_col)


def missing_parents(parent_ids: DataFrame, references: list[DataFrame], size: int | None = None) -> DataFrame:
    """Distinct non-NULL ids (one column, ``__ref``) that occur in ``references`` but not in ``parent_ids``.

    An id with very many references is one entry in its task.  The result is written to a folder of its own: mostly it is small, and joins then need not shuffle for it.
    ``size`` is a number of rows that parents and references together do not exceed, if it is known.
    """
    marked = union_all([parent_ids.withColumn("__exists", F.lit(True)), *(refs.withColumn("__exists", F.lit(False)) for refs in references)])
    dealt = deal_by_id(marked.filter(F.col("__ref").isNotNull()), "__ref", IDS_PER_TASK, size)
    missing = dealt.groupBy("__ref").agg(F.bool_or("__exists").alias("__exists")).filter(~F.col("__exists")).select("__ref")
    return write_and_read(missing, new_run_dir(missing.sparkSession, "missing_parents"))


def check_foreign_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS, sizes: dict[str, int] | None = None) -> DataFrame:
    """Non-NULL references with no parent row; a NULL reference passes.

    ``sizes`` are the tables' numbers of rows, counted here if not given.
    """
    children: dict[tuple[str, str], list] = {}
    for spec in specs.values():
        for fk in spec.foreign_keys:
            children.setdefault((fk.parent, fk.parent_column), []).append((spec, fk.column))
    sizes = sizes or count_rows({name: tables[name] for name in {parent for parent, _ in children} | {spec.name for keys in children.values() for spec, _ in keys}})
    parts = []
    for (parent, parent_column), keys in children.items():
        references = [tables[spec.name].select(F.col(column).alias("__ref")) for spec, column in keys]
        size = sizes[parent] + sum(sizes[spec.name] for spec, _ in keys)
        missing = missing_parents(tables[parent].select(F.col(parent_column).alias("__ref")), references, size)
        for spec, column in keys:
            orphans = tables[spec.name].join(missing, F.col(column) == F.col("__ref"), "left_semi")
            parts.append(_violations(spec, orphans, "foreign_key", column))
    return union_all(parts).distinct()


def check_enums(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Values outside their allowed set, compared exactly; NULL passes."""
    parts = []
    for name, spec in specs.items():
        for column, allowed in spec.enums.items():
            bad = tables[name].filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            parts.append(_violations(spec, bad, "enum", column))
    return union_all(parts).distinct()


def check_ranges(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Values outside their inclusive range; NULL passes."""
    parts = []
    for name, spec in specs.items():
        for column, (lo, hi) in spec.ranges.items():
            bad = tables[name].filter((F.col(column) < lo) | (F.col(column) > hi))
            parts.append(_violations(spec, bad, "range", column))
    return union_all(parts).distinct()


def check_type_limits(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Text longer than its declared length in characters, and money that does not fit decimal(10,2)."""
    parts = []
    for name, spec in specs.items():
        conditions = [(c, F.char_length(c) > n) for c, n in spec.max_lengths.items()]
        conditions += [(c, F.abs(F.col(c)) >= MONEY_LIMIT) for c in spec.money]
        if not conditions:
            continue
        any_bad = reduce(lambda a, b: a | b, [cond for _, cond in conditions])
        tests = F.array_compact(F.array(*[F.when(cond, F.lit(c)) for c, cond in conditions]))
        exploded = tables[name].filter(any_bad).select(spec.key, F.explode(tests).alias("__col"))
        parts.append(_violations(spec, exploded, "type_limit", F.col("__col")))
    return union_all(parts).distinct()


def check_constraints(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Every rule at once: one row per distinct violation."""
    sizes = count_rows({name: tables[name] for name in specs})
    parts = [
        check_primary_keys(tables, specs, sizes),
        check_unique_email(tables["customers"]),
        check_not_null(tables, specs),
        check_foreign_keys(tables, specs, sizes),
        check_enums(tables, specs),
        check_ranges(tables, specs),
        check_type_limits(tables, specs),
    ]
    return union_all(parts).distinct()


ROW_RULES = ("not_null", "foreign_key", "enum", "range", "type_limit")


def row_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Violations of the rules that a single row can break on its own (and its references)."""
    return union_all(
        [
            check_not_null(tables, specs),
            check_foreign_keys(tables, specs),
            check_enums(tables, specs),
            check_ranges(tables, specs),
            check_type_limits(tables, specs),
        ]
    )


def quarantine(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> dict[str, DataFrame]:
    """Each table's distinct rows, flagged for quarantine.

    A row is quarantined if its id breaks a row-level rule, if another distinct row holds the same
    id, or if its id is NULL.  Every row carries ``rules`` (the sorted rules its id breaks, NULL if
    none) and ``quarantined``.  The broken rules of all tables are found once and shared.
    """
    distinct_rows = {name: deal_by_id(tables[name], spec.key, ROWS_PER_TASK).distinct() for name, spec in specs.items()}
    found = [row_violations(tables, specs).select("table_name", "row_key", "rule")]
    for name, spec in specs.items():
        dup_ids = (
            distinct_rows[name]
            .groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter((F.col("__n") > 1) | F.col(spec.key).isNull())
        )
        found.append(dup_ids.select(F.lit(name).alias("table_name"), id_text(spec.key).alias("row_key"), F.lit("primary_key").alias("rule")))
    rules = union_all(found).groupBy("table_name", "row_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    # Written, so that the joins know how few they mostly are and leave the tables where they lie.
    rules = write_and_read(rules, new_run_dir(rules.sparkSession, "broken_rules"))
    out = {}
    for name, spec in specs.items():
        own = rules.filter(F.col("table_name") == name).select("row_key", "rules")
        flagged = distinct_rows[name].join(own, id_text(spec.key).eqNullSafe(F.col("row_key")), "left")
        out[name] = flagged.select(*spec.column_names, "rules", F.col("rules").isNotNull().alias("quarantined"))
    return out


def delete_set_null(categories: DataFrame, ids: list[int]) -> DataFrame:
    """Delete categories ``ids`` and clear the parent pointer of their direct children."""
    kept = categories.filter(~F.col("category_id").isin(*ids) | F.col("category_id").isNull())
    parent = F.when(F.col("parent_category_id").isin(*ids), F.lit(None).cast("bigint")).otherwise(
        F.col("parent_category_id")
    )
    return kept.select("category_id", "category_name", parent.alias("parent_category_id"))


def restrict_blockers(requested: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Requested ids that some child row still references, with one flag per child table.

    ``requested`` has one column ``id``; ``children`` maps a flag name to (child table, column).
    """
    ids = requested.select(F.col("id")).filter(F.col("id").isNotNull()).distinct()
    flagged = ids
    for flag, (child, column) in children.items():
        refs = child.select(F.col(column).alias("id")).distinct().withColumn(flag, F.lit(True))
        flagged = flagged.join(refs, "id", "left")
    flags = list(children)
    flagged = flagged.select("id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    return flagged.filter(reduce(lambda a, b: a | b, [F.col(f) for f in flags]))


def delete_restrict(
    parent: DataFrame, key: str, requested: DataFrame, children: dict[str, tuple[DataFrame, str]]
) -> tuple[DataFrame, DataFrame]:
    """Delete the requested ids from ``parent`` only if no child row references any of them.

    Returns (new parent table, blocked ids with their flags).  If any id is blocked, the parent table
    is returned unchanged.
    """
    blocked = restrict_blockers(requested, children)
    if blocked.isEmpty():
        remaining = parent.join(requested.select(F.col("id").alias(key)), key, "left_anti")
        return remaining.select(*parent.columns), blocked
    return parent, blocked
