"""Invented text in place of personal data, under which joins and duplicate audits find the same as before.

A replacement's letters come from a keyed hash of all spellings that the shop's database holds for the same
text, and the case of these letters from a keyed hash of the exact spelling.  So equal texts stay equal,
texts that differ in case or accents alone still do so, and nobody without the secret can try out likely names.

Most texts are spelled in one way only.  Their replacement depends on nothing but the text, so it is made where
the row lies; only texts with several spellings are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key
from orderclean.session import cut_lineage, new_run_dir
from orderclean.sources.writes import write_and_read

# Letters of a replacement: as many as the shortest personal column holds.
LETTERS = 30


def _keyed_hash(secret: str, purpose: str, text: str) -> Column:
    """Hex digits that depend on the secret, hashed in twice as in an HMAC."""
    inner = F.sha2(F.concat(F.lit(f"{purpose}|{secret}|"), F.col(text)), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|{purpose}|"), inner), 256)


def _invented(secret: str, column: str, first: str, text: str) -> Column:
    """The replacement of ``text``, of whose spellings ``first`` is the lowest."""
    letters = F.translate(_keyed_hash(secret, f"{column} letters", first), "0123456789abcdef", "abcdefghijklmnop")
    digits = F.substring(_keyed_hash(secret, f"{column} case", text), 1, LETTERS)
    pairs = F.arrays_zip(F.split(F.substring(letters, 1, LETTERS), "").alias("letter"), F.split(digits, "").alias("digit"))
    return F.array_join(F.transform(pairs, lambda p: F.when(p["digit"] >= "8", F.upper(p["letter"])).otherwise(p["letter"])), "")


def several_spellings(rows: DataFrame, column: str) -> DataFrame:
    """The distinct texts of ``column`` that the database holds for equal to another one there."""
    texts = rows.select(column).filter(F.col(column) != "")
    spellings = texts.groupBy(db_text_key(column)).agg(F.collect_set(column).alias("values")).filter(F.size("values") > 1)
    return spellings.select(F.explode("values").alias(column))


def replacements(rows: DataFrame, column: str, secret: str) -> DataFrame:
    """(value, replacement) for every distinct text of ``column`` but null and the empty one."""
    values = rows.select(F.col(column).alias("value")).filter("value <> ''").distinct()
    spellings = values.groupBy(db_text_key("value").alias("same")).agg(F.min("value").alias("first"), F.collect_list("value").alias("values"))
    spelled = spellings.select("first", F.explode("values").alias("value"))
    return spelled.select("value", _invented(secret, column, "first", "value").alias("replacement"))


def pseudonymise(rows: DataFrame, columns: tuple[str, ...], secret: str) -> DataFrame:
    """``rows`` with the texts of ``columns`` replaced; null and empty texts, copies and other columns stay.

    Texts with several spellings are written: mostly they are few, and the rows then stay where they lie.
    """
    given, order, run = rows, rows.columns, new_run_dir(rows.sparkSession, "spellings")
    for column in columns:
        spelled = write_and_read(several_spellings(given, column), f"{run}/{column}")
        found = cut_lineage(replacements(spelled, column, secret))
        joined = rows.join(found, F.col(column) == F.col("value"), "left")
        replaced = F.coalesce("replacement", _invented(secret, column, column, column))
        rows = joined.withColumn(column, F.when(F.col(column) != "", replaced).otherwise(F.col(column))).select(*order)
    return rows
