"""Read the retail tables with their declared schema, never an inferred one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderclean.schema import DUMP_STATEMENTS_SCHEMA, SPECS


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One retail table, with the declared column order and types."""
    if name == "dump_statements":
        return spark.read.schema(DUMP_STATEMENTS_SCHEMA).parquet(table_path(root, name))
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The retail tables under ``root`` as a name-to-DataFrame mapping (lazy; nothing is read yet)."""
    return {n: read_table(spark, root, n) for n in (names or list(SPECS))}
