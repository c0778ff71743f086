"""Catalog tables and checked writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.schema import SPECS
from orderclean.session import cut_lineage
from orderclean.sources.writes import write_many


def create_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "retail") -> DataFrame:
    """Create ``database`` if missing and register the eight tables in it with their declared types.

    Each run writes every table to a new version folder under the database location and points the
    catalog table at it, so a rerun replaces the table's contents without appending to it and
    without deleting files another reader may still use.  Returns (table_name, row_count) read back
    from the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = spark.catalog.getDatabase(database).locationUri
    version = uuid.uuid4().hex
    paths = {name: f"{location}/{name}/v-{version}" for name in SPECS}
    write_many(
        [
            (tables[name].select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns]), paths[name])
            for name, spec in SPECS.items()
        ]
    )
    counts = []
    for name, spec in SPECS.items():
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{paths[name]}'")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=paths[name], source="parquet", schema=spec.schema)
        counts.append(
            spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_if_clean(candidate: DataFrame, check: Callable[[DataFrame], DataFrame], path: str) -> tuple[int, bool]:
    """Write ``candidate`` to the new location ``path`` only if ``check(candidate)`` finds no rows.

    The candidate is checkpointed once, so the check and the write see the same rows and a failed check
    leaves nothing at ``path`` or beside it.  An existing ``path`` makes the write fail rather than overwrite.
    Returns (rows found by the check, written).
    """
    staged = cut_lineage(candidate)
    failed = check(staged).count()
    if failed:
        return failed, False
    staged.write.mode("errorifexists").parquet(path)
    return 0, True
