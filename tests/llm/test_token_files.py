"""Exact round trips through the coder and the files, against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderclean.llm import token_files as t


def test_coder_round_trip(tmp_path, monkeypatch):
    monkeypatch.setattr(t, "BLOCK_TOKENS", 5000)
    rng = np.random.default_rng(1)
    for tokens in ([], [7], [3] * 9000, rng.integers(0, 2**32, 12_000), rng.zipf(1.3, 30_000) % 50_000):
        tokens = np.array(tokens, "<u4")
        path = t.write_file(str(tmp_path), pa.array(["a", None]), [len(tokens) // 3, len(tokens) - len(tokens) // 3], tokens)
        assert np.array_equal(np.concatenate(list(t.TokenFile(path).texts())), tokens)
    file = t.TokenFile(path)
    assert np.array_equal(file.block(3), tokens[15_000:20_000])
    assert os.path.getsize(path) < 3 * len(tokens)


def test_damage_is_noticed(tmp_path):
    path = t.write_file(str(tmp_path), pa.array([1]), [1000], np.arange(1000, dtype="<u4"))
    data = bytearray(open(path, "rb").read())
    data[40] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(ValueError, match="damaged"):
        t.TokenFile(path).block(0)


def test_documents_round_trip(spark, monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    parts = ["It's", "déjà", "<|endoftext|>", "x y", "ΑΣ", "İ", "123", "!?", "é", "漢字", "a b", "\x1c", "don't--", "🙂", "The.", "J\u030c", "A\u030a,", "<|ENDOFTEXT|>", "9.", "x.,", "»,"]
    texts = [None, "", " \n", *("".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t\r"]) for _ in range(rng.randint(1, 80))) for _ in range(300))]
    rows = [(i * 7 % 1009, x, i) for i, x in enumerate(texts)] + [(None, "no id", 0), (7, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    ids = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    expected, start = [], 0
    for doc_id, text, _ in ordered:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in t.tokenize_to_files(docs).collect()), key=lambda r: r[1])
    assert got == expected
    assert t.tokenize_to_files(docs.limit(0)).count() == 0


def test_tokenizers_that_keep_blanks_get_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["the cat", " the  cat.", "a\n\nb", None, "It's, it.", "the cat"]
    expected = [np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 9], "<u4").tobytes() for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = t.tokenize_to_files(docs, path, end_id=9).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["ids_crc32"]) for r in got] == [(len(e) // 4, zlib.crc32(e)) for e in expected]
