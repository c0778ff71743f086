"""Grades of held-out texts made up for the test, whose share of odd symbols sets the grade."""

from __future__ import annotations

import random

from orderclean.llm import grading as g
from orderclean.llm.common import held_out


def test_grades_of_held_out_texts(spark):
    rng = random.Random(3)
    rows, grades = [], []
    for i in range(1500):
        grade = rng.choice([1, 2, 3, 5])
        rows.append((i, " ".join(rng.choice(["house", "tree", "river", "stone"]) + "%" * (rng.random() < (5 - grade) / 5) for _ in range(rng.randint(40, 120))), "x"))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", "x"), (None, "a", "x")], "doc_id long, text string, grade string")
    labels = spark.createDataFrame(grades + [(1, None), (None, 3)], "doc_id long, quality int")
    model = g.fit(docs, labels)
    assert model.grades == [1, 2, 3, 5] and all(a < b for a, b in zip(model.thresholds, model.thresholds[1:]))
    got = g.grade_texts(docs, model, wanted=3)
    assert got.columns == ["doc_id", "grade", "expected_grade", "tail_probability"] and got.count() == 1503
    test = [r for r in got.join(labels, "doc_id").filter(held_out("doc_id")).collect() if r["quality"]]
    assert sum(abs(r["expected_grade"] - r["quality"]) for r in test) <= 0.5 * len(test)
    assert sum((r["tail_probability"] >= 0.5) == (r["quality"] >= 3) for r in test) >= 0.9 * len(test) > 200
    unknown = g.grade_texts(docs, g.fit(docs, labels.limit(0))).first()
    assert unknown["expected_grade"] is None and unknown["tail_probability"] is None
    assert g.grade_texts(docs.limit(0), model).count() == 0
