"""Removed spans against a table of every string of the repeated length."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from orderclean.llm import repeats as r


def plain(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    result = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        result.append((len(t), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept))
    return result


def odd_texts(rng: random.Random) -> list[str | None]:
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [noise(n) for n in (330, 380, 399, 420, 900, 3000)]
    texts = [noise(rng.randint(0, 700)) + rng.choice(shared) + noise(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 60) :] for _ in range(60)]
    exact = [noise(400), noise(401), noise(2500)]
    return [*texts, *exact, *exact, None, "", "x" * 399, "x" * 400, "y" * 401, "ab" * 900, "z" * 399 + "é", exact[2][:1200] + "!" + exact[2][1201:]]


def test_removed_bytes_match_all_strings(spark, monkeypatch):
    monkeypatch.setattr(r, "SHARD_BYTES", 20_000)
    texts = odd_texts(random.Random(8))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    got = {x["id"]: (x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in r.cut_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_passage_in_many_surroundings_is_spread(spark, monkeypatch):
    monkeypatch.setattr(r, "CROWDED_PASSAGES", 20)
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = noise(900)
    texts = [noise(300) + shared + noise(300) for _ in range(200)] + odd_texts(rng)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {x["id"]: (x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in r.cut_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)
    met = r.candidates(docs.selectExpr("string(doc_id) AS row", "text")).groupBy("anchor").count()
    assert met.agg({"count": "max"}).first()[0] <= 20


def test_only_passages_with_a_repeated_anchor_are_cut(spark):
    rng = random.Random(10)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = noise(400)
    texts = [noise(3000) for _ in range(100)] + [noise(500) + shared + noise(500) for _ in range(2)]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "row string, text string").repartition(3)
    met = r.candidates(docs).collect()
    assert {x["row"] for x in met} == {"100", "101"}
    assert len(met) <= 6


def test_merged_transforms_agree_with_counting():
    rng = random.Random(6)
    base = "".join(rng.choice("ab") for _ in range(2000)).encode()
    texts = [base[i : i + rng.randint(400, 700)] for i in (0, 10, 300, 300, 900, 1200)] + [b"c" * 450]
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    for shards in ([texts], [texts[:3], texts[3:]], [[t] for t in texts]):
        found = r.merged_repeats([r.Shard(s) for s in shards])
        for group, flags in zip(shards, found):
            at = 0
            for t in group:
                assert [counts[t[i : i + 400]] > 1 for i in range(len(t) - 399)] == flags[at : at + len(t) - 399].tolist()
                at += len(t) + 1


def test_empty_table(spark):
    assert r.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
