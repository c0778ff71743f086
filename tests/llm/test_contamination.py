"""Decontamination against a brute-force search for every window."""

from __future__ import annotations

import random
import re

from orderclean.llm import contamination as c

DOC_SCHEMA = "doc_id long, text string, found string, n_words int"


def brute(text: str | None, items: dict[str | None, str | None], window: int = 13) -> tuple[int, int, list[str]]:
    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    words, hit, ids = split(text), set(), []
    for item, value in items.items():
        parts = split(value)
        size = min(window, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit |= {i + k for i in at for k in range(size)}
        ids += [item] if at and item is not None else []
    return len(words), len(hit), sorted(ids)


def odd_texts(rng: random.Random) -> tuple[dict[str, str], list[str | None]]:
    word = lambda: rng.choice(["a", "b", "É", "é", "Foo", "9x"])
    items = {str(i): " ".join(word() for _ in range(rng.choice([1, 3, 12, 13, 14, 40]))) for i in range(12)} | {"90": "", "91": "!? --", "92": "solo"}
    items["93"] = items["4"]
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [f"x {rng.choice(list(items.values()))}, y {rng.choice(list(items.values()))}" for _ in range(60)]
    return items, [*texts, None, "", "...", "SOLO", "  "]


def test_automaton_finds_what_brute_force_finds(monkeypatch):
    for seed in range(15):
        monkeypatch.setattr(c, "LISTED_MOVES", (24, 1)[seed % 2])
        items, texts = odd_texts(random.Random(seed))
        automaton = c.ItemAutomaton([(k, v.encode()) for k, v in items.items()])
        for text in texts:
            words = c.fold_words(text.encode() if text else None)
            spans, ids = automaton.find(words)
            got = len(words), sum(e - s for s, e in c.join_spans(spans)), sorted(ids)
            assert got == brute(text, items)


def test_blocks_and_clashing_columns(spark, monkeypatch):
    items, texts = odd_texts(random.Random(99))
    docs = spark.createDataFrame([(i, t, "mine", i) for i, t in enumerate(texts)] + [(None, None, None, None), (0, texts[0], "mine", 0)], DOC_SCHEMA)
    bench = spark.createDataFrame([(int(k), v) for k, v in items.items()] + [(None, "a b"), (95, None), (3, items["3"])], "item_id int, text string")
    items[None] = "a b"
    monkeypatch.setattr(c, "BLOCK_BYTES", 60)
    rows = c.find_items(docs, bench, "hits").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r["hits"]["n_words"], r["hits"]["n_hit"], sorted(r["hits"]["items"])) == brute(r["text"], items)
    kept = c.drop_contaminated(docs, bench)
    assert kept.schema == docs.schema
    expected = [t for t in [*texts, None, texts[0]] if not ((b := brute(t, items))[1] and 20 * b[1] >= b[0])]
    assert sorted(str(r["text"]) for r in kept.collect()) == sorted(map(str, expected))


def test_cutting_leaves_the_rest_of_the_text(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"Keep, this! ({item.upper()}) and that."), (2, "nothing here"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["text"] for r in c.cut_items(docs, bench).orderBy("doc_id").collect()] == ["Keep, this! () and that.", "nothing here", None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert c.find_items(docs, bench, "hits").count() == 0
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert c.drop_contaminated(one, bench).count() == 1
