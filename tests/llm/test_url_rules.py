"""URL rules against a plain reading of them, and against SQL."""

from __future__ import annotations

import duckdb
import pytest

from orderclean.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts

URLS = [
    None, "", "no scheme/en/", "://", "http://", "http://COM", "http://com/", "http://Example.COM/en/1", "http://example.com/en",
    "http://notexample.com/en/1", "http://a.b.example.com/en/x?y=/fr/", "http://www.example.com/en/x/y/z", "http://x.www.example.com/en/",
    "https://a.net/es/", "https://a.net/english/", "https://a.net?x=/fr/", "https://a.net#/fr/", "https://a.org/es/", "http://.com/", "http://a..com//en/",
    "mailto:x http://a.net/fr/://b.com/", "http://é.net/fr/ü", "http://user@a.net:80/fr/", "http://a.com\n/en/", "http://" + "a." * 3000 + "net/fr/" + "b/" * 3000,
]


def plain_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    ends = lambda text, marks: min([text.index(m) for m in marks if m in text], default=len(text))
    host, path = rest[: ends(rest, "/?#")], rest[ends(rest, "/?#") :]
    host, path = "".join(c.lower() if c < "\x80" else c for c in host), path[: ends(path, "?#")]
    fitting = [r for r in rules if (host == r[0] or host.endswith(f".{r[0]}")) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


@pytest.mark.parametrize(
    "rules",
    [
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")],
        [("net", "/en", "block"), ("com", "", "block"), ("a.b.example.com", "/en/x", "allow"), ("example.com", "/en/x/y", "block")],
        [("net", "/" + "b/" * 40, "block")],
        [],
    ],
)
def test_verdicts_equal_a_plain_reading(spark, rules):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS * 2)], "id int, url string, Judged string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert judged.columns == ["id", "url", "Judged", "_judged"]
    assert {r["id"]: tuple(r["_judged"]) for r in judged.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(URLS * 2)}


def test_block_wins_between_equal_rules_and_odd_rules_never_fit(spark):
    rules = [("A.com", "/", "allow"), ("a.com", "/", "block"), (None, "/", "block"), ("b.com", "/", None), ("c.com", None, "block")]
    pages = spark.createDataFrame([("http://a.com/x",), ("http://b.com/",), ("http://c.com",)], "url string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r["url"]: r["judged"]["verdict"] for r in judged.collect()} == {"http://a.com/x": "block", "http://b.com/": "allow", "http://c.com": "block"}


def test_no_rows(spark):
    pages = spark.createDataFrame([], "url string")
    assert judge_urls(pages, spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")).count() == 0


def test_pages_equal_their_sql(spark, tmp_path):
    rows = [(i, u) for i, u in enumerate(URLS)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{tmp_path}/pages.parquet/*.parquet'")
    found = page_verdicts(spark, str(tmp_path))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(PAGE_VERDICTS_SQL).fetchall())
