"""Mixing sources to target weights by repeating documents.

The tokens of each source are totalled, each source gets a target, and the ratio of target to total is
the source's repetition rate.  A document is emitted floor(rate) times, plus once more with a
probability equal to the rate's fraction, drawn from a hash of its id and of the seed that serves its
source best, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderclean.llm.common import free_name, read, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
DRAWS = 32
BLANKS = " \t\n\u000b\f\r"


def word_count(text: str) -> Column:
    """Number of runs of characters other than blanks in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, size: str, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """One row per source: source, source_size, target and rate.

    Sources in code-point order, null last, take the weights in turn and split ``share`` times all
    sizes by weight.  A target stops at ``max_repeats`` times its source's size, and the others share
    the excess by weight.  With sources sorted by that limit per unit of weight, those that stop form
    a prefix, so running sums give the level at which the rest share.
    """
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = limited.withColumn("level", left / F.sum("weight").over(after))
    rank = F.row_number().over(by_limit).alias("rank")
    first = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("rank", "level"))).over(everything)
    level, shared = level.select("*", rank), first["level"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(shared * F.col("weight"), F.col("limit").cast("double")))
    rated = level.select("source", "source_size", target.alias("target"))
    return rated.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def _copies(rate: Column, seed: Column, id_column: str) -> Column:
    """floor(rate), and one more with the probability of the rest, drawn from seed and id."""
    draw = F.pmod(F.xxhash64(seed, F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _seeded_targets(docs: DataFrame, id_column: str, text: str, source: str, weights: tuple[int, ...], share: float, max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(id, source, size) of every row, and each source's size, target, rate and seed, both written as tables.

    One draw can miss the target of a source with few or very unequal documents by far.  So ``DRAWS`` seeds
    are tried on every source, and the one whose words come nearest to the target is kept.
    """
    sizes = written(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")), "mix-sizes")
    targets = written(source_targets(sizes, "source", "size", weights, share, max_repeats).withColumnRenamed("source", "of"), "mix-targets")
    seeds = [F.lit(seed + k).cast("long") for k in range(DRAWS)]
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
    taken = rated.groupBy("of", "source_size", "target", "rate").agg(*(F.sum(F.col("size") * _copies(F.col("rate"), s, "id")).alias(f"taken_{k}") for k, s in enumerate(seeds)))
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("missed"), s.alias("seed")) for k, s in enumerate(seeds))))
    return sizes, written(taken.select("of", "source_size", "target", "rate", best["seed"].alias("seed")), "mix-seeds")


def repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """id, source, size, source_size, target and copies for every row of ``docs``.

    A null text has size 0; a null source is a source of its own; rows that share an id draw alike.
    The totals are written as a table first, so Spark joins them by their known size and can split a
    source that holds a large part of all rows.
    """
    sizes, targets = _seeded_targets(docs, id_column, text, source, weights, share, max_repeats, seed)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return rows.select("id", "source", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed"), "id").alias("copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated or left out as its source's rate asks; the columns stay as they are."""
    _, targets = _seeded_targets(docs, id_column, text, source, weights, share, max_repeats, seed)
    mixed = free_name(docs, "mixed")
    rows = docs.join(targets.select(F.struct("of", "rate", "seed").alias(mixed)), F.col(source).eqNullSafe(F.col(mixed)["of"]))
    copies = _copies(F.col(mixed)["rate"], F.col(mixed)["seed"], id_column)
    return rows.withColumn(mixed, F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).drop(mixed)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its size in words, its source's size and target, and the words the mix takes of it."""
    rows = repeats(read(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
