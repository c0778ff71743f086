"""Targets against a round-by-round sharing of the excess, and repetition of whole documents."""

from __future__ import annotations

import random
from collections import Counter

from orderclean.llm import mixing as m


def shared(totals: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target = {}
    while True:
        free = [s for s in names if s not in target]
        left = 1.5 * sum(totals.values()) - sum(target.values())
        wanted = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if wanted[s] > 2 * totals[s]]
        if not over:
            return target | wanted
        target |= {s: 2.0 * totals[s] for s in over}


def test_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "a", "b", "B", "é", "", None, "z"])) for i in range(3000)] + [(None, None, "only null"), (7, "x y", "b"), (7, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = m.repeats(docs).collect()
    totals = Counter()
    for _, text, source in rows:
        totals[source] += len((text or "").split())
    expected = shared(dict(totals))
    taken = Counter()
    for r in got:
        assert r["source_size"] == totals[r["source"]]
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * max(1, expected[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(got) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.01 * target + 20
    mixed = m.mix(docs.withColumnRenamed("doc_id", "size"), id_column="size")
    assert mixed.columns == ["size", "text", "source"]
    assert Counter(r["size"] for r in mixed.collect()) == Counter({k: n for r in got if (n := r["copies"]) for k in [r["id"]]}) + Counter({7: 2 * next(r["copies"] for r in got if r["id"] == 7 and r["size"] == 2)})


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert m.mix(docs).count() == m.repeats(docs).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r["target"] for r in m.repeats(blank).collect()] == [0.0, 0.0]
