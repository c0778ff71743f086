"""Quality grades from text by an ordinal cumulative-link regression.

All grades share one set of weights over hashed text features.  The weights give a text one number,
and ordered thresholds on that number give the probability of each grade or better.  From those follow
the expected grade and the tail probability by which texts are selected.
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

SAMPLE_ROWS = 3_000
BUCKETS = 1 << 16
STEPS = 150
RATE = 0.05
SCALE = 20.0
SHRINK = 1e-4


@dataclass
class GradeModel:
    """The grades in order, the shared weights, and one threshold between each two neighbours."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values: the share of each three-byte sequence, and marks for length and repetition."""
    text = text or b""
    words = text.split()
    marks = [f"length {len(words).bit_length()}", f"distinct {10 * len(set(words)) // max(1, len(words))}"]
    marked = np.array([zlib.crc32(m.encode()) % BUCKETS for m in marks])
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return marked, np.ones(len(marks))
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    counts = np.bincount(codes, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    return np.append(seen, marked), np.append(SCALE * counts[seen] / len(codes), np.ones(len(marks)))


def at_least(model: GradeModel, text: bytes | None) -> np.ndarray:
    """Probability of each grade above the lowest, or better; falls from grade to grade."""
    buckets, values = features(text)
    return 1 / (1 + np.exp(-np.clip(model.weights[buckets] @ values - model.thresholds, -30, 30)))


def train(texts: list[bytes | None], grades: list[int]) -> GradeModel:
    """Fit weights and thresholds together; each grade weighs the same, however rare it is.

    With fewer than two grades there is no threshold, and every text gets the one known grade.
    """
    levels = sorted(set(grades))
    weights = np.zeros(BUCKETS)
    if len(levels) < 2:
        return GradeModel(levels, weights, np.empty(0))
    parts = [features(text) for text in texts]
    owner = np.repeat(np.arange(len(parts)), [len(b) for b, _ in parts])
    buckets, values = np.concatenate([b for b, _ in parts]), np.concatenate([v for _, v in parts])
    level = np.searchsorted(levels, grades)
    above = level[:, None] > np.arange(len(levels) - 1)
    share = (1 / np.bincount(level) / len(levels))[level][:, None]
    # The first threshold is free; each further one lies a positive gap above the one before.
    steps = np.zeros(len(levels) - 1)
    state = np.zeros((2, BUCKETS + len(steps)))
    for turn in range(1, STEPS + 1):
        gaps = np.append(steps[:1], np.exp(steps[1:]))
        score = np.bincount(owner, weights[buckets] * values, minlength=len(parts))
        error = (1 / (1 + np.exp(-np.clip(score[:, None] - np.cumsum(gaps), -30, 30))) - above) * share
        by_weight = np.bincount(buckets, error.sum(axis=1)[owner] * values, minlength=BUCKETS) + SHRINK * weights
        by_gap = -np.cumsum(error.sum(axis=0)[::-1])[::-1] * np.append(1.0, gaps[1:])
        slope = np.append(by_weight, by_gap)
        state[0] += 0.1 * (slope - state[0])
        state[1] += 0.01 * (slope * slope - state[1])
        size = np.sqrt(state[1] / (1 - 0.99**turn))
        move = RATE * state[0] / (1 - 0.9**turn) / (size + 0.02 * size[:BUCKETS].max() + 1e-12)
        weights -= move[:BUCKETS]
        steps -= move[BUCKETS:]
    return GradeModel(levels, weights, np.cumsum(np.append(steps[:1], np.exp(steps[1:]))))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", grade: str = "quality") -> GradeModel:
    """Train on at most ``SAMPLE_ROWS`` graded texts outside the held-out fold, those with the least id hashes.

    Null grades and ids are not used; of an id graded more than once the lowest grade counts.
    """
    known = labels.filter(F.col(grade).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.min(F.col(grade).cast("int")).alias("grade"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = sorted(texts.join(F.broadcast(chosen), "id").collect(), key=lambda r: (str(r["id"]), r["text"] or b""))
    return train([r["text"] for r in rows], [r["grade"] for r in rows])


def grade_texts(docs: DataFrame, model: GradeModel, wanted: int | None = None, text: str = "text") -> DataFrame:
    """(all columns but the text, expected_grade, tail_probability): the probability of grade ``wanted`` or better.

    ``wanted`` defaults to the best grade.  Null texts are graded as empty ones.  Without any grade to
    learn from both columns are null.  Columns of these names stay, and the new ones get an underscore in front.
    """
    added = [free_name(docs, name) for name in ("expected_grade", "tail_probability")]
    others = [field for field in docs.schema if field.name != text]
    names = [field.name for field in others]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = (model.grades.index(wanted) if wanted is not None else len(model.grades) - 1) - 1

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = np.array(shared.value.grades, float)
        for batch in batches:
            rows = []
            for value in binary_values(batch, text):
                tail = at_least(shared.value, value)
                expected = float(grades[0] + tail @ np.diff(grades)) if len(grades) else None
                rows.append((expected, None if not len(grades) else float(tail[place]) if place >= 0 else 1.0))
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array([r[i] for r in rows], pa.float64()) for i in (0, 1))], [*names, *added])

    return docs.mapInArrow(graded, T.StructType([*others, *(T.StructField(name, T.DoubleType()) for name in added)]))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its expected quality grade, the probability of the best grade, and whether it is selected."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = grade_texts(docs, fit(docs, read(spark, tables_dir, "labels")))
    return rows.select("doc_id", held_out("doc_id").alias("held_out"), "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("selected"))
