"""Small helpers of the corpus operators: column names, text bytes, splits and written tables."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.session import new_run_dir
from orderclean.sources.writes import write_and_read

FOLDS = 5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus: a ``name.parquet`` file or folder under ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared output folder, so that no later step or lost executor recomputes it."""
    return write_and_read(df, new_run_dir(df.sparkSession, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` already has a column called so in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(id_column: str) -> Column:
    """True for the fifth of all ids kept out of training: CRC-32 of the id's text divisible by five."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def binary_values(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()
