"""Language identification by words first and shorter and shorter character n-grams for the rest.

A known word scores by its log frequency in each language.  A word that was never seen scores by its
longest character n-grams that were, then by shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import free_name, held_out, read

UNDETERMINED = "und"
SAMPLE_ROWS = 1_000
MIN_COUNT = 3
LONGEST_GRAM = 4
KNOWN_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Languages, their log shares, and for each level (0: words, n: n-grams) a row of log scores per entry."""

    languages: list[str]
    prior: np.ndarray
    levels: list[dict[str, int]]
    scores: np.ndarray


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none if the text is null or has no letter."""
    words = _WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its two ends marked by a space; the whole if it is shorter."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(max(1, len(padded) - n + 1))]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``SAMPLE_ROWS`` labelled texts per language, chosen by a hash of their ids.

    Rows with a null language or text, and the held-out fold, are not used.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column)).select(F.col(id_column).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.empty(0), [{} for _ in range(LONGEST_GRAM + 1)], np.empty((0, 0)))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE_ROWS / n))))
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            words: Counter = Counter()
            for language, value in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.update((language, w) for w in words_of(value))
            for (language, word), n in words.items():
                seen[language, 0, word] += n
                for k in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, k):
                        seen[language, k, gram] += n
            keys = list(zip(*seen)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()), pa.array(seen.values(), pa.int64())], ["lang", "level", "entry", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, level int, entry string, n long")
    totals = counted.groupBy("level", "entry", "lang").agg(F.sum("n").alias("n")).groupBy("level", "entry").agg(F.collect_list(F.struct("lang", "n")).alias("by"), F.sum("n").alias("n"))
    rows = totals.filter(F.col("n") >= MIN_COUNT).select("level", "entry", "by").collect()
    rows.sort(key=lambda r: (r["level"], r["entry"]))
    return _model(sizes, rows)


def _model(sizes: dict[str, int], rows: list) -> LanguageModel:
    """Smoothed log frequencies, as log shares of each entry among the languages."""
    languages = sorted(sizes)
    column = {language: i for i, language in enumerate(languages)}
    levels: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    counts = np.zeros((len(rows), len(languages)))
    level_of = np.array([r["level"] for r in rows], int)
    for i, r in enumerate(rows):
        levels[r["level"]][r["entry"]] = i
        for entry in r["by"]:
            counts[i, column[entry["lang"]]] = entry["n"]
    scores = np.log(counts + 0.5)
    for level in range(LONGEST_GRAM + 1):
        here = level_of == level
        scores[here] -= np.log(counts[here].sum(axis=0) + 0.5 * here.sum() + 1)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    prior = np.log(np.array([sizes[language] for language in languages], float))
    return LanguageModel(languages, prior - np.log(np.exp(prior).sum()), levels, scores)


class WordScores(dict):
    """Word to row number in ``rows``; a word met for the first time is scored by its n-grams."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.levels[0])
        self.model = model
        self.rows = np.concatenate([model.scores, np.zeros((1024, len(model.languages)))])
        self.used = len(model.scores)

    def __missing__(self, word: str) -> int:
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        row, self.used = self.used, self.used + 1
        for n in range(LONGEST_GRAM, 0, -1):
            level = self.model.levels[n]
            seen = [level[g] for g in grams(word, n) if g in level]
            if seen:
                self.rows[row] = self.model.scores[seen].sum(axis=0) / len(seen)
                break
        self[word] = row
        return row


def predict(model: LanguageModel, text: str | None, known: WordScores) -> tuple[str, float]:
    """The likeliest language of a whole text and its probability; undetermined without a letter or without a model."""
    words = words_of(text)
    if not words or not model.languages:
        return UNDETERMINED, 0.0
    places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    total = known.rows[places].sum(axis=0) + model.prior
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its score in two new columns.

    Columns of these names stay, and the new ones get an underscore in front.
    """
    added = free_name(docs, lang_column), free_name(docs, score_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(shared.value)
        for batch in batches:
            found = []
            for value in batch.column(text):
                if len(known) > KNOWN_WORDS + len(shared.value.levels[0]):
                    known = WordScores(shared.value)
                found.append(predict(shared.value, value.as_py(), known))
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return docs.mapInArrow(identified, T.StructType([*docs.schema.fields, T.StructField(added[0], T.StringType()), T.StructField(added[1], T.DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with its probability and whether it was held out of training."""
    docs = read(spark, tables_dir, "documents")
    return identify(docs.select("doc_id", "text"), fit(docs)).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
