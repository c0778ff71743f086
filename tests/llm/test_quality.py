"""Text measures against a plain count, and limits that follow each group."""

from __future__ import annotations

import random
import re

from orderclean.llm import quality as q


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


def test_measures_of_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a\n\n a\na\na ", "é 😀 #| x", "a b c d e f g h", "x " * 30, "a b c d e f g h i " * 3]
    texts += [rng.choice(" \n").join(rng.choice("ab#é") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, limits string")
    rows = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in q.measures(docs).collect()}
    assert rows == {i: plain(t) for i, t in enumerate(texts)}


def test_limits_follow_the_source(spark):
    rng = random.Random(2)
    prose = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) + mark for _ in range(100))
    rows = [(i, prose(""), "en", "plain") for i in range(250)] + [(1000 + i, prose("|" * rng.choice([1, 2])), None, "tables") for i in range(250)]
    rows += [(5000, prose("||"), "en", "plain"), (5001, prose("||"), None, "tables"), (5002, "too short", "en", None), (5003, None, None, None), (5003, None, None, None)]
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in q.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert got[5000] == (False, False)
    assert got[5001] == (False, True)
    assert got[5002] == got[5003] == (True, False)
    assert all(got[i] == (False, True) for i in range(250))


def test_texts_of_copied_lines_are_dropped(spark):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(6))
    rows = [(i, "\n".join(line() for _ in range(10)), "en", "web") for i in range(30)]
    rows.append((100, "\n".join(f"{line()}\nsee more\nsee more" for _ in range(7)), "en", "web"))
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in q.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert got == {i: (False, True) for i in range(30)} | {100: (False, False)}


def test_junk_in_a_large_part_of_a_source_is_dropped(spark):
    rng = random.Random(4)
    text = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) + mark for _ in range(60))
    sizes = {"small": 40, "large": 240}
    rows = [(source, i % 8 == 0, text("#" * rng.randint(2, 4) if i % 8 == 0 else "")) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, "es", source) for i, (source, _, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in q.judge(docs).collect()}
    assert kept == {i: not junk for i, (_, junk, _) in enumerate(rows)}


def test_empty_table(spark):
    assert q.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
