"""Language and toxicity models on held-out rows of languages and insults made up for the test."""

from __future__ import annotations

import random

from orderclean.llm import language, toxicity
from orderclean.llm.common import held_out

SYLLABLES = {"aa": "ka lo mi tu re na", "bb": "sch ung ver ich zen ort", "cc": "eau que oi ment ère ou"}


def sentence(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(3, 60))), lang) for i in range(900)]
    odd = [(5000, None, "aa"), (5001, "", "bb"), (5002, "12 ½ !?", "cc"), (5003, "kalo", None), (None, "verschung", None), (5003, "kalo", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("held", held_out("doc_id"))
    model = language.fit(docs)
    got = language.identify(docs, model).collect()
    test = [r for r in got if r["held"] and r["doc_id"] < 900]
    assert sum(r["lang_pred"] == r["lang"] for r in test) >= 0.98 * len(test) > 100
    assert all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [by_id[k] for k in (5000, 5001, 5002, 5003, None)] == ["und", "und", "und", "aa", "bb"]
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts_and_misspellings(spark):
    rng = random.Random(2)
    insults = ["grumbold", "snarvik", "plonter"]
    rows, labels = [], []
    for i in range(1500):
        words, toxic = sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 120)), int(rng.random() < 0.25)
        for _ in range(2 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    marks = spark.createDataFrame(labels + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    got = [r for r in toxicity.score(docs.join(marks, "doc_id"), model).filter(held_out("doc_id")).collect() if r["toxic"] is not None]
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in got) >= 0.95 * len(got) > 200
    odd = toxicity.score_texts(model, [None, b"", b"grumboldd sn\xc3\xa4rvik grumbolt", b"kalomi"], {})
    assert odd[0] == odd[1] and odd[2] > 0.5 > odd[3]
    assert toxicity.drop_toxic(docs, marks).schema == docs.schema
    assert toxicity.drop_toxic(docs, marks.limit(0)).count() == 1500
    assert toxicity.drop_toxic(docs.limit(0), marks).count() == 0
