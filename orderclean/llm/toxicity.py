"""Toxicity scores from subword-bag embeddings, averaged over passages into a linear softmax.

A word is the bag of its character n-grams (byte n-grams of the lower-cased word between ``<`` and
``>``, plus the whole word), hashed into a table of small vectors.  The vectors of a passage's words
are averaged and a linear softmax turns the average into the probability of the label; a text scores
as its most toxic passage.  Vectors and softmax are trained together in numpy, so a misspelling that
was never seen shares most of its n-grams, and thus its vector, with the word it imitates.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import binary_values, free_name, held_out, read

SAMPLE_ROWS = 1_000
PASSAGE_WORDS = 8
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
STEPS = 60
RATE = 0.3
DAMPING = 0.02
MIN_TEXTS = 5
KNOWN_WORDS = 400_000

# Letters, digits and everything outside ASCII stay; A-Z become a-z; the rest separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket (its vector times the softmax weights), the bias and the vectors."""

    weights: np.ndarray
    bias: float
    vectors: np.ndarray
    softmax: np.ndarray


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bag of each word: bucket, number of the word and share in the word's average.

    The whole word weighs as much as all of its n-grams together.
    """
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    buckets, owners = [], []
    rolling = np.zeros(len(data) + 1, np.uint32)
    for n in range(1, max(GRAMS) + 1):
        rolling = rolling[:-1][: len(data) - n + 1] * np.uint32(16777619) ^ data[n - 1 :]
        if n in GRAMS:
            whole = np.flatnonzero(left[: len(rolling)] >= n)
            buckets.append(_bucket(rolling[whole], n))
            owners.append(word[whole])
        rolling = np.append(rolling, np.uint32(0))
    counts = np.bincount(np.concatenate(owners), minlength=len(words))
    shares = [(0.5 / np.maximum(counts, 1)).astype(np.float32)[x] for x in owners]
    buckets.append(_bucket(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), 0))
    owners.append(np.arange(len(words), dtype=np.int32))
    shares.append(np.where(counts > 0, 0.5, 1.0).astype(np.float32))
    return np.concatenate(buckets), np.concatenate(owners), np.concatenate(shares)


def _bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (hashes ^ np.uint32(salt * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    return ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32)


def passage_logits(word_scores: np.ndarray) -> np.ndarray:
    """Mean word score of every passage: ``PASSAGE_WORDS`` words, each half overlapping the next."""
    n = len(word_scores)
    total = np.concatenate(([0.0], np.cumsum(word_scores)))
    starts = np.arange(0, max(1, n - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2)
    ends = np.minimum(starts + PASSAGE_WORDS, n)
    return (total[ends] - total[starts]) / PASSAGE_WORDS


def score_texts(model: ToxicityModel, texts: list[bytes | None], known: dict[bytes, float]) -> list[float]:
    """Probability of the label for each text; a text without words scores by the bias alone.

    ``known`` keeps the scores of words met before; words new to it are scored together, once each.
    """
    split = [(text or b"").translate(_FOLD).split() for text in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [word for word in set().union(*split) if word not in known]
    if new:
        buckets, owners, share = word_grams(new)
        known.update(zip(new, np.bincount(owners, model.weights[buckets] * share).tolist()))
    scores = []
    for words in split:
        logit = model.bias
        if words:
            logit += float(passage_logits(np.fromiter(map(known.__getitem__, words), np.float64, len(words))).max())
        scores.append(float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
    return scores


def train(texts: list[bytes | None], labels: list[int], steps: int = STEPS) -> ToxicityModel:
    """Fit vectors and softmax jointly, by full batches over the most toxic passages of each text.

    Steps are scaled per weight, but damped for weights whose gradient stays small, so that n-grams
    of a few texts are not learned by heart.  Without any row, or with one label only, the model
    scores every text by the share of label 1.
    """
    labels = np.asarray(labels, np.float64)
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = float(np.log(prior / (1 - prior)))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), bias, vectors, softmax)

    known: dict[bytes, int] = {}
    word_ids, starts, ends, owner = [], [], [], []
    at = 0
    for k, text in enumerate(texts):
        words = (text or b"").translate(_FOLD).split()
        word_ids.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        first = np.arange(0, max(1, len(words) - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2)
        starts.append(at + first)
        ends.append(at + np.minimum(first + PASSAGE_WORDS, len(words)))
        owner.append(np.full(len(first), k))
        at += len(words)
    per_text = word_ids
    word_ids, starts, ends, owner = map(np.concatenate, (word_ids, starts, ends, owner))
    grams, gram_word, share = word_grams(list(known))
    texts_with = np.bincount(np.concatenate([np.unique(x) for x in per_text]), minlength=len(known))
    support = np.bincount(grams, texts_with[gram_word], minlength=BUCKETS)
    common = support[grams] >= MIN_TEXTS
    grams, gram_word, share = grams[common], gram_word[common], share[common]
    doc_start = np.flatnonzero(np.diff(owner, prepend=-1))
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))

    first, second = [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]
    bias = np.array(-2.0)
    for step in range(1, steps + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        weights = vectors @ direction
        word_score = np.bincount(gram_word, weights[grams] * share, minlength=len(known))
        total = np.concatenate(([0.0], np.cumsum(word_score[word_ids])))
        logit = (total[ends] - total[starts]) / PASSAGE_WORDS
        top = np.maximum.reduceat(logit, doc_start)
        soft = np.exp(4 * (logit - top[owner]))
        soft /= np.add.reduceat(soft, doc_start)[owner]
        pooled = np.add.reduceat(soft * logit, doc_start) + bias
        error = (1 / (1 + np.exp(-np.clip(pooled, -30, 30))) - labels) * balance
        pull = soft * error[owner] / PASSAGE_WORDS
        flow = np.bincount(starts, pull, minlength=at + 1) - np.bincount(ends, pull, minlength=at + 1)
        by_word = np.bincount(word_ids, np.cumsum(flow)[:-1], minlength=len(known))
        by_gram = np.bincount(grams, by_word[gram_word] * share, minlength=BUCKETS)
        slope = vectors.T @ by_gram
        grads = (np.outer(by_gram, direction), np.stack([-slope, slope], 1), np.array(error.sum()))
        for i, (value, grad) in enumerate(zip((vectors, softmax, bias), grads)):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.99 * second[i] + 0.01 * grad * grad
            size = np.sqrt(second[i] / (1 - 0.99**step))
            value -= RATE * first[i] / (1 - 0.9**step) / (size + DAMPING * size.max() + 1e-12)
    vectors[support < MIN_TEXTS] = 0
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias), vectors, softmax)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled texts outside the held-out fold.

    The sample holds at most ``SAMPLE_ROWS`` texts of label 1 and twice as many others, those with
    the smallest hashes of their ids, so that reruns agree.  Null labels and ids are not used; of an
    id labelled more than once the highest label counts.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label).cast("int")).alias("label"))
    order = F.xxhash64("id"), F.col("id")
    chosen = known.filter("label = 1").orderBy(*order).limit(SAMPLE_ROWS)
    chosen = chosen.union(known.filter("label = 0").orderBy(*order).limit(2 * SAMPLE_ROWS))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"] or b""))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability of the label for each whole text in a new column ``score_column``.

    If ``docs`` has a column of that name, it stays and the new one gets an underscore in front.
    Null and empty texts, and texts without a letter or digit, get the score of the bias alone.
    """
    name = free_name(docs, score_column)
    small = docs.sparkSession.sparkContext.broadcast(ToxicityModel(model.weights.astype(np.float32), model.bias, None, None))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                scores = score_texts(small.value, binary_values(part, text), known)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, whether it was held out of training, score and predicted label."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, tables_dir, "labels"))
    return score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; the columns stay as they are."""
    name = free_name(docs, "toxicity")
    return score(docs, fit(docs, labels), score_column=name).filter(F.col(name) < threshold).drop(name)
