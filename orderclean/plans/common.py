"""Helpers shared by the bound jobs: reading the tables and writing results to fresh folders."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.session import new_run_dir
from orderclean.sources.tables import read_table, read_tables
from orderclean.sources.writes import write_and_read, write_many

__all__ = ["row_counts", "table", "tables", "write_and_read", "write_many", "write_result"]


def tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, list(names))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def write_result(spark: SparkSession, job: str, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each named output of one run of ``job`` into the run's own folder and read them back."""
    run = new_run_dir(spark, job)
    return {name: write_and_read(df, os.path.join(run, name)) for name, df in outputs.items()}



def row_counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    """(table_name, ``column``): the number of rows of each table, empty ones included."""
    counts = [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)
