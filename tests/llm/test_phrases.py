"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderclean.llm import phrases
from orderclean.llm.phrases import document_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(docs: list[tuple]) -> list[tuple]:
    counts, words = Counter(), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            counts.update((lang, *tokens[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= 10}
    rows = []
    for (lang, *phrase), a in candidates.items():
        longer = [n for (other, *long), n in candidates.items() if other == lang and len(long) > len(phrase) and phrase in (long[:2], long[1:])]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        rows.append((lang, " ".join(phrase), a, *cuts[k], words[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for row in rows:
        ranks[row[0]] += 1
        yield (row[0], ranks[row[0]], *row[1:])


def found(spark, folder, docs: list[tuple]) -> list[tuple]:
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    rows = document_collocations(spark, str(folder))
    assert rows.columns == COLUMNS
    return sorted(map(tuple, rows.collect()))


def invented_texts(n: int) -> list[tuple]:
    """Texts made up for the test: few words, so that phrases repeat, with odd characters and separators."""
    draw = random.Random(4)
    words = ["the", "New", "york", "É", "é", "a\x00b", "\x1c", "x\x01", "x", "ﬁ", "🙂", "o'clock", " ", " "]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "!?"]
    text = lambda size: "".join(draw.choice(words[: draw.choice([3, len(words)])]) + draw.choice(gaps) for _ in range(size))
    odd = [None, "", " ", "...", "the", "the new", "\n"]
    return [(i, draw.choice([*odd, *[text(draw.randrange(60))] * 20]), draw.choice(["en", "en", "en", "de", None])) for i in range(n)]


def test_collocations_equal_plain_counting(spark, tmp_path):
    docs = invented_texts(300)
    docs += docs[:20]
    assert found(spark, tmp_path, docs) == list(plain_collocations(docs))


def test_no_rows(spark, tmp_path):
    assert found(spark, tmp_path, []) == []


def test_counts_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_000
    rows = [("en", 1, "a", big), ("en", 1, "b", big + 7), ("en", 2, "a b", big - 1)]
    row = phrases.scored(spark.createDataFrame(rows, "lang string, words int, phrase string, n long")).first()
    assert row["score"] == 1_000_000 * (big - 1) ** 2 // (big * (big + 7))


def test_bursting_chunks_and_spilling_keep_every_path(monkeypatch):
    texts = [text.encode() for _, text, _ in invented_texts(200) if text]

    def counts(chunk: int, burst: int, spill: bool) -> dict[bytes, int]:
        monkeypatch.setattr(phrases, "CHUNK", chunk)
        monkeypatch.setattr(phrases, "BURST_PATHS", burst)
        trie, runs = phrases.PhraseTrie(), []
        for text in texts:
            trie.add(text)
        for _ in trie.count():
            if spill:
                runs += trie.runs(3)
        runs += trie.runs(3)
        return {phrase: n for part in range(3) for _, phrase, n in phrases._merged([run[1:] for run in runs if run[0] == part], 1)}

    whole = counts(1 << 20, 1000, spill=False)
    assert len(whole) > 500
    assert counts(40, 3, spill=True) == counts(1 << 20, 3, spill=False) == whole
