"""Preparing incoming batches: schema defaults for omitted columns and new dense ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderclean.functions.draws import instant
from orderclean.schema import NOW, SPECS, TableSpec
from orderclean.session import cut_lineage
from orderclean.sources.store import TableStore


def apply_defaults(batch: DataFrame, spec: TableSpec, as_of: dt.datetime) -> DataFrame:
    """The batch in the table's column order, omitted columns filled with their defaults.

    Only columns the batch does not have are filled; a NULL the batch supplies stays NULL.  A column
    without a default becomes NULL.  ``as_of`` stands for the current time.
    """
    present = set(batch.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
            continue
        default = spec.defaults.get(name)
        value = instant(as_of) if default == NOW else F.lit(default)
        cols.append(value.cast(dtype).alias(name))
    return batch.select(*cols)


def assign_ids(batch: DataFrame, existing: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """Give each batch row the id ``m + k``: m is the largest ``id_col`` of ``existing`` (0 if empty),
    and k counts from 1 in ``order_by`` order.

    Ids are dense, unique and independent of how the batch is split.  Rows are dealt into ranges of
    all ordering columns and checkpointed; each range is ranked by its own task, and its offset is the
    number of rows in earlier ranges.  Only one count per range reaches the driver.
    """
    current_max = existing.agg(F.max(id_col)).first()[0] or 0
    ranged = cut_lineage(batch.repartitionByRange(*order_by).withColumn("__range", F.spark_partition_id()))
    sizes = sorted((r["__range"], r["n"]) for r in ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = [(k, sum(n for _, n in sizes[:i])) for i, (k, _) in enumerate(sizes)]
    offset_df = batch.sparkSession.createDataFrame(offsets, "__range int, __offset bigint")
    w = Window.partitionBy("__range").orderBy(*order_by)
    ranked = ranged.join(F.broadcast(offset_df), "__range").withColumn("__rank", F.row_number().over(w))
    new_id = (F.lit(current_max) + F.col("__offset") + F.col("__rank")).cast("bigint")
    return ranked.withColumn(id_col, new_id).drop("__range", "__offset", "__rank")


def by_position(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind a batch's columns to the table's columns by position (as an INSERT without a column list
    does) and cast them to the declared types."""
    if len(batch.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} takes {len(spec.columns)} values per row, the batch has {len(batch.columns)}")
    return batch.select(*[F.col(src).cast(dtype).alias(name) for src, (name, dtype) in zip(batch.columns, spec.columns)])


def append_rows(store: TableStore, batches: dict[str, DataFrame], source: str) -> None:
    """Append batches, bound by position, to the tables they are named after; all become visible at once.

    Batches of the store's own tables are taken as they are.  No reference is checked here: a load appends
    all tables first and audits foreign keys after.
    """
    bound = {name: by_position(batch, SPECS[name]) if name in SPECS else batch for name, batch in batches.items()}
    store.commit(store.write(bound), source)
