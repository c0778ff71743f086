"""Quality rules whose limits adapt to each language and source.

A few base rules reject broken texts outright.  For the rest, quantile sketches of each measure are
kept per language and source and merged upwards to the language and to the whole corpus.  A text is
dropped where a measure lies far outside the range its own group usually has.  Everything runs as
built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.llm.common import free_name, read, written

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
PARENT_ROWS = 200
FENCE = 7.6
ACCURACY = 1_000
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\u000b\f\r"

# How far above its group's median a measure may always lie, however narrow the group's range is.
SLACK = {"word_length": 4.0, "symbol_share": 0.05, "dup_line_share": 0.4}


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, and only where the result is needed."""
    return F.transform(F.array(value), result)[0]


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of each window in order.

    Equal hashes stand side by side once sorted.  Back in text order, each repeated window adds the
    words that the repeated window before it did not cover.
    """

    def positions(rows: Column) -> Column:
        same = lambda row, i: F.coalesce(F.get(rows, i)["hash"] == row["hash"], F.lit(False))
        again = F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))
        return F.array_sort(F.transform(again, lambda row: row["at"]))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        _let(F.array_sort(placed), positions),
        start,
        lambda seen, at: F.struct((seen["words"] + F.least(at - seen["last"], F.lit(WINDOW_WORDS))).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )


def _joined(hashes: str, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + distance)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the whole text replaced by n_words and its word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Only lines with a word count.  Null and empty texts have zero of each.  Words are compared by 64-bit hashes.  The hash of a
    window is built by doubling: from words to pairs, fours and eights.
    """
    others = [c for c in docs.columns if c != text]
    value = F.coalesce(F.col(text), F.lit(""))
    line_has_word = lambda line: F.translate(line, BLANKS, "") != ""
    rows = docs.select(
        *others,
        F.length(F.translate(value, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(F.filter(F.split(value, "\n"), line_has_word), lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"),
        F.transform(F.filter(F.split(value, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_w1"),
    )
    for n in (1, 2, 4):
        rows = rows.withColumn(f"_w{2 * n}", _joined(f"_w{n}", n))
    windows = F.slice("_w8", 1, F.greatest(F.size("_w1") - (WINDOW_WORDS - 1), F.lit(0)))
    lines = F.col("_lines.all").cast("long").alias("n_lines"), (F.col("_lines.all") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines")
    rows = rows.select(*others, F.size("_w1").cast("long").alias("n_words"), "word_chars", "n_symbols", *lines, windows.alias("_windows"))
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered_words(F.col("_windows"))).otherwise(0)
    return rows.withColumn("n_repeat_words", repeated.cast("long")).drop("_windows")


def base_failed() -> Column:
    """True for texts too short to judge or made mostly of repetitions."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _ratios() -> dict[str, Column]:
    return {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbol_share": F.col("n_symbols") / F.col("word_chars"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
    }


def adaptive_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per (lang, source) of the texts that pass the base rules, with the highest usual value of each ratio.

    Sketches of the ratios are merged per group, per language and for the whole corpus in one
    aggregation.  The limit is the median plus ``FENCE`` times its distance to the 75th percentile,
    and at least ``SLACK`` above the median, so junk in up to a quarter of a group does not raise it.
    A group's limits are averaged with its language's, and those with the whole corpus's: the parent
    counts as ``PARENT_ROWS`` texts.  The average is geometric, as a small group's limit can be far too high.
    """
    sound = measured.filter(~base_failed()).select(F.col(lang).alias("lang"), F.col(source).alias("source"), *(c.alias(k) for k, c in _ratios().items()))
    quantiles = [F.percentile_approx(k, [0.5, 0.75], ACCURACY).alias(k) for k in SLACK]
    levels = sound.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(F.grouping_id().alias("level"), F.count("*").alias("rows"), *quantiles)
    limits = [(F.col(k)[0] + F.greatest(FENCE * (F.col(k)[1] - F.col(k)[0]), F.lit(slack))).alias(k) for k, slack in SLACK.items()]
    levels = written(levels.select("level", "lang", "source", "rows", F.struct(*limits).alias("limits")), "quality-limits")
    group, language, corpus = (levels.filter(F.col("level") == k) for k in (0, 1, 3))
    corpus = corpus.select(F.col("limits").alias("parent"))
    language = language.join(F.broadcast(corpus), F.lit(True)).select(F.col("lang").alias("of"), _averaged().alias("parent"))
    joined = group.join(language, F.col("lang").eqNullSafe(F.col("of")))
    return joined.select("lang", "source", _averaged().alias("limits"))


def _averaged() -> Column:
    """The limits of ``rows`` texts averaged with their parent's."""
    own = F.col("rows") / (F.col("rows") + PARENT_ROWS)
    return F.struct(*(F.exp(own * F.log(F.col("limits")[k]) + (1 - own) * F.log(F.col("parent")[k])).alias(k) for k in SLACK))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with the text replaced by its measures, base_failed and kept.

    Null languages and sources are groups of their own.  Columns with the name of a new one stay, and the new
    one gets an underscore in front.  The measures are written as a table, so they are computed once and Spark
    can split a source that holds a large part of all rows.
    """
    given = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    measured = written(measures(given), "quality-measures")
    limits = written(adaptive_limits(measured), "quality-group-limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    rows = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = reduce(lambda a, b: a & b, (F.coalesce(ratio <= F.col("limits")[k], F.lit(True)) for k, ratio in _ratios().items()))
    new = {c: F.col(c) for c in measured.columns if c not in ("row", "lang", "source")} | {"base_failed": base_failed(), "kept": ~base_failed() & usual}
    return rows.select("row.*", *(column.alias(free_name(docs, name)) for name, column in new.items()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the base rules, and whether it is kept."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(docs).drop("lang", "source", "n_lines")
