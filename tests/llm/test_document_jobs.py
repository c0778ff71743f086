"""The jobs bound to the corpus tables, on small tables of odd texts, column by column."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from orderclean.llm import contamination, grading, language, mixing, quality, repeats, simhash, toxicity
from tests.llm import test_contamination, test_mixing, test_quality, test_repeats, test_simhash

ROWS = 90


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder, documents and benchmark items; the texts are made up for the test."""
    rng = random.Random(12)
    items, texts = test_contamination.odd_texts(rng)
    texts = [*texts, *test_repeats.odd_texts(rng)]
    texts = [None, "", "...", *rng.sample(texts, ROWS - 3)]
    docs = [(i, text, rng.choice(["en", "de", None]), rng.choice(["web", "books", None]), 1, "extra") for i, text in enumerate(texts)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score int, kept string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(int(k), v) for k, v in items.items()], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, ROWS, 2)] + [(3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), docs, items


def by_id(found, columns: list[str]) -> dict[int, tuple]:
    assert found.columns[: len(columns)] == columns
    rows = {r["doc_id"]: tuple(r)[1 : len(columns)] for r in found.collect()}
    assert set(rows) == set(range(ROWS)) and found.count() == ROWS
    return rows


def test_contamination_report(spark, tables):
    folder, docs, items = tables
    found = by_id(contamination.contamination_report(spark, folder), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    for i, text, *_ in docs:
        words, hit, ids = test_contamination.brute(text, items)
        assert found[i] == (words, hit, len(ids), sha256(",".join(ids).encode()).hexdigest(), hit > 0 and 20 * hit >= words)


def test_near_duplicate_components(spark, tables):
    folder, docs, _ = tables
    prints = {i: test_simhash.plain_fingerprint(text) for i, text, *_ in docs}
    component = test_simhash.components(prints)
    found = by_id(simhash.near_duplicate_components(spark, folder), ["doc_id", "fingerprint", "component_id"])
    assert found == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_repeated_passages(spark, tables):
    folder, docs, _ = tables
    found = by_id(repeats.repeated_passages(spark, folder), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    expected = test_repeats.plain([text for _, text, *_ in docs])
    assert found == {i: (*counts, sha256(kept).hexdigest()) for i, (*counts, kept) in enumerate(expected)}


def test_mixed_documents(spark, tables):
    folder, docs, _ = tables
    found = by_id(mixing.mixed_documents(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])
    totals = Counter()
    for _, text, _, source, *_ in docs:
        totals[source] += len((text or "").split())
    target = test_mixing.shared(dict(totals))
    for i, text, _, source, *_ in docs:
        size, source_size, own, taken = found[i]
        assert (size, source_size) == (len((text or "").split()), totals[source]) and own == pytest.approx(target[source])
        assert taken in (0, size, 2 * size)


def test_quality_verdicts(spark, tables):
    folder, docs, _ = tables
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = by_id(quality.quality_verdicts(spark, folder), columns)
    for i, text, *_ in docs:
        plain = test_quality.plain(text)
        failed = plain[0] < 20 or 100 * plain[4] > 30 * plain[0]
        assert found[i][:6] == (*plain, failed) and not (failed and found[i][6])


@pytest.mark.parametrize("job, columns", [(language.document_languages, ["lang_pred", "score"]), (toxicity.toxicity_scores, ["score", "predicted"]), (grading.document_grades, ["expected_grade", "tail_probability", "selected"])])
def test_predictions(spark, tables, job, columns):
    found = by_id(job(spark, tables[0]), ["doc_id", "held_out", *columns])
    for i, (held, *values) in found.items():
        assert held == (crc32(str(i).encode()) % 5 == 0)
        if columns[0] == "lang_pred":
            assert values[0] in ("en", "de", "und") and 0 <= values[1] <= 1 and (i > 2 or values[0] == "und")
        elif columns[-1] == "predicted":
            assert 0 <= values[0] <= 1 and values[1] == (values[0] >= 0.5)
        else:
            assert 0 <= values[0] <= 1 and values[2] == (values[1] >= 0.5)


def test_clashing_columns_stay(spark, tables):
    """Columns with the names of new ones keep their values."""
    folder, docs, _ = tables
    given = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 AS n_words", "2 AS limits", "3 AS lang_pred", "4 AS expected_grade")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for found, new in (
        (quality.judge(given), {"_n_words", "_kept", "base_failed"}),
        (language.identify(given, language.fit(given)), {"_lang_pred", "_score"}),
        (toxicity.score(given, toxicity.fit(given, labels)), {"_score"}),
        (grading.grade_texts(given, grading.fit(given, labels)), {"_expected_grade", "tail_probability"}),
    ):
        assert new <= set(found.columns)
        assert {tuple(r) for r in found.select("score", "kept", "n_words", "limits", "lang_pred", "expected_grade").collect()} == {(1, "extra", 1, 2, 3, 4)}
