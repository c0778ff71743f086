"""Profiles of the tables: per-column counts, delivery lead-time quantiles and brand spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key

# Size of the HyperLogLog sketches (2^14 buckets, about 0.8% standard error); the profile promises
# distinct counts within 5%.
SKETCH_LG_K = 14
# Accuracy of the quantile sketch: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: row_count, null_count and approx_distinct.

    Each table is scanned once: one aggregate computes every column's counts and sketches together.
    Sketches are mergeable binary objects, so partial sketches are combined before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        types = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            # The sketch takes integers, strings and bytes; other types are counted by their exact text.
            # It skips empty strings, so every text gets a character in front.
            value = F.col(c) if types[c] in ("bigint", "int") else F.concat(F.lit("="), F.col(c).cast("string"))
            aggs.append(F.count(F.col(c)).alias(f"__nn{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LG_K)).alias(f"__d{i}"))
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col("__rows") - F.col(f"__nn{i}")).alias("null_count"),
                        F.col(f"__d{i}").alias("approx_distinct"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
        long = wide.select(F.col("__rows").alias("row_count"), stacked.alias("s"))
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("s.column_name").alias("column_name"),
                F.col("row_count").cast("bigint"),
                F.col("s.null_count").cast("bigint").alias("null_count"),
                F.col("s.approx_distinct").cast("bigint").alias("approx_distinct"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def delivery_time_quantiles(shipping: DataFrame) -> DataFrame:
    """Per carrier as written: shipments with both dates, and the 50th, 90th and 99th percentile of
    the hours from shipping to delivery."""
    dated = shipping.filter(F.col("ship_date").isNotNull() & F.col("delivery_date").isNotNull())
    hours = (F.timestamp_diff("SECOND", F.col("ship_date"), F.col("delivery_date")) / F.lit(3600.0)).cast("double")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = dated.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"), q.alias("q"))
    return agg.select(
        "carrier",
        F.col("shipments").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def spelling_variants(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Values written in more than one way that the database treats as equal.

    Returns (<column>_key = smallest spelling, spellings = distinct spellings sorted, <id>s count).
    """
    present = df.filter(F.col(column).isNotNull())
    per_spelling = present.select(db_text_key(column).alias("__k"), F.col(column).alias("__v"), id_col).distinct()
    grouped = per_spelling.groupBy("__k").agg(
        F.min("__v").alias("key"),
        F.array_sort(F.collect_set("__v")).alias("spellings"),
        F.count_distinct(id_col).alias("ids"),
    )
    return grouped.filter(F.size("spellings") > 1).select("key", "spellings", "ids")
