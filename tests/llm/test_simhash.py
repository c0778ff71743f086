"""SimHash components against all pairs of fingerprints."""

from __future__ import annotations

import random

import xxhash

from orderclean.llm import simhash as s


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_bits():
    for text in (None, "", " \t", "one", "One TWO", "É é a b c a b c", "a b c d e f g " * 50):
        assert s.fingerprint(text.encode() if text else None) == plain_fingerprint(text)


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0, 1, 7, 15, 31 << 20, (1 << 64) - 1}
    for c in centres:
        for _ in range(12):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            values.add(c)
    prints = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in prints.values()], "fingerprint long")
    number = {v: k for k, v in prints.items()}
    links = [(number[r["node"] % (1 << 64)], number[r["other"] % (1 << 64)]) for r in s.near_links(rows).collect()]
    label = {k: k for k in prints}
    for _ in prints:
        for a, b in links:
            assert (prints[a] ^ prints[b]).bit_count() <= 3
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(prints)


def test_components_of_odd_documents(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(300)) for _ in range(6)]
    texts = [b.replace("aaa", "AAA", k) + (" end" * (k > 2)) for b in base for k in range(5)] + [None, "", " ", "two words", "Two words"]
    docs = spark.createDataFrame([(i + 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    expected = components({i + 10: plain_fingerprint(t) for i, t in enumerate(texts)})
    assert {r["id"]: r["component"] for r in s.near_duplicates(docs).collect()} == expected
    kept = s.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert s.keep_one_of_each(docs.limit(0)).count() == 0
