"""Archives written, read back and joined into captures."""

from __future__ import annotations

import base64
import hashlib
import io

from orderclean.llm import warc as w


def test_captures_of_odd_pages(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", "WARC/1.1\r\n\r\n", "x" * 300_000, "<p>é</p>", " "]
    rows = [(20 - i, None if i == 2 else f"http://h/é {i}\n?[", x, "other") for i, x in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string, first string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in w.archived_pages(spark, str(tmp_path)).collect()}
    first = {}
    for page_id, _, value, _ in sorted(rows):
        first.setdefault((value or "").encode(), page_id)
    for page_id, _, value, _ in rows:
        payload = (value or "").encode()
        revisit = first[payload] != page_id
        name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id] == (len(payload), name, "revisit" if revisit else "response", first[payload] if revisit else None)


def test_payloads_and_nested_records(spark):
    pages = spark.createDataFrame([(1, "http://a/b", "long enough"), (2, "http://a/c", "long enough"), (3, "u", "ab"), (4, "u", "ab"), (None, None, None)], "page_id int, url string, html string")
    files = w.write_archives(pages, min_bytes=5)
    rows = {r["metadata"]["page_id"]: r for r in w.assemble(w.read_archives(files)).collect()}
    assert len(rows) == 5
    assert rows["1"]["response"]["payload"] == b"long enough" and rows["1"]["request"]["target_uri"] == "http://a/b"
    assert rows["2"]["response"]["refers_to"] == rows["1"]["capture_id"]
    assert [rows[k]["response"]["record_type"] for k in ("2", "3", "4", None)] == ["revisit", "response", "response", "response"]


def test_plain_archive_without_companions(spark):
    body = b"HTTP/1.1 200 OK\r\n\r\nhello"
    plain = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(body), body)
    found = list(w.records(io.BytesIO(plain * 2)))
    assert [r["payload"] for r in found] == [b"hello"] * 2
    assert w.assemble(spark.createDataFrame([tuple(r.values()) for r in found], w.RECORD)).count() == 1


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert w.read_archives(w.write_archives(pages)).count() == 0
