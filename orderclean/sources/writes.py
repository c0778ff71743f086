"""Writing result tables: to new locations only, alone or as concurrent jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` (failing if it exists) and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_many(writes: list[tuple[DataFrame, str]], mode: str = "errorifexists", partition_by: list[str] | None = None, parallel: int = 8) -> None:
    """Run independent writes ``(df, path)`` as concurrent Spark jobs.

    Each write is its own job; submitting them from several threads lets the scheduler run their
    tasks side by side instead of one small job after another.
    """

    def run(item: tuple[DataFrame, str]) -> None:
        df, path = item
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    if not writes:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(writes)))) as pool:
        list(pool.map(run, writes))
