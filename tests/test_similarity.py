"""Near-duplicate pairs against an all-pairs comparison of shingle sets (test-made texts)."""

from __future__ import annotations

import itertools
import random
import re

from orderclean.operators.similarity import near_duplicate_pairs


def _shingles(text):
    if text is None:
        return set()
    tokens = [t.lower() for t in re.findall(r"[^\W_]+", text)]
    return {" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)}


def _brute(rows, threshold=0.8):
    sets = {}
    for rid, text in rows:
        sets.setdefault(rid, _shingles(text))
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if not sa or not sb:
            continue
        sim = len(sa & sb) / len(sa | sb)
        if sim >= threshold:
            out[(a, b)] = sim
    return out


def test_pairs_match_brute_force(spark):
    rng = random.Random(7)
    words = "great fit cheap refund quality fast slow noisy quiet box gift color size works broke again".split()
    base = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(12)]
    rows = []
    rid = 1
    for text in base:
        rows.append((rid, text))
        tokens = text.split()
        tokens[rng.randrange(len(tokens))] = "changed"
        rows.append((rid + 1, " ".join(tokens)))
        rows.append((rid + 2, text.upper() + " !!"))
        rid += 3
    rows += [(500, None), (501, "too short"), (502, "Too, short!"), (503, "Ünïcode wörds here ok"), (504, "ünïcode WÖRDS here ok")]
    rows.append((1, base[0]))
    df = spark.createDataFrame(rows, "review_id bigint, review_text string")
    got = {(r["review_id_a"], r["review_id_b"]): r["similarity"] for r in near_duplicate_pairs(df, "review_id", "review_text").collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for k, v in got.items():
        assert abs(v - expected[k]) < 1e-12


def test_shingles_of_all_texts_are_not_shuffled_for_few_pairs(spark):
    # Made-up reviews, of which two are nearly the same.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(50)] + [(50, " ".join(f"w0x{j}" for j in range(19)))]
    pairs = near_duplicate_pairs(spark.createDataFrame(rows, "review_id bigint, review_text string"), "review_id", "review_text")
    plan = spark._jvm.PythonSQLUtils.explainString(pairs._jdf.queryExecution(), "formatted")
    shuffles = [step for step in plan.split("\n\n") if ") Exchange" in step]
    assert shuffles and not any("sh_a#" in step or "sh_b#" in step for step in shuffles)
    assert [tuple(r)[:2] for r in pairs.collect()] == [(0, 50)]
