"""WARC archives of fetched pages: writing them, reading them and joining the records of each capture.

A capture is a request, a response (or a revisit, if the payload was archived before) and a metadata
record.  Request and metadata name the response in ``WARC-Concurrent-To``; the reader joins records
through these ids into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import read, written
from orderclean.llm.files import create, open_file
from orderclean.session import new_run_dir

FILE_BYTES = 256_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("concurrent_to", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_RECORD_ARROW = pa.schema([(f.name, pa.int64() if f.name == "payload_bytes" else pa.binary() if f.name == "payload" else pa.string()) for f in RECORD])


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(kind: str, page_id: object, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page_id}/{payload_digest}')}>"


def record(kind: str, name: str, content_type: str, body: bytes, uri: str | None, date: str, **more: str) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date, "Content-Type": content_type, "Content-Length": str(len(body))}
    if uri is not None:
        headers["WARC-Target-URI"] = uri
    headers |= {k.replace("_", "-"): v for k, v in more.items()}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def capture(page_id: object, url: str | None, payload: bytes, first_id: object, date: str) -> bytes:
    """The three records of one capture; ``first_id`` is the page that already archived the same payload, if any."""
    name = digest(payload)
    uri = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    try:
        host = urlsplit(uri or "").netloc
    except ValueError:
        host = ""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if first_id is None else "revisit"
    main = record_id("capture", page_id, name)
    more = {"WARC_Payload_Digest": f"sha1:{name}"}
    if first_id is not None:
        more |= {"WARC_Refers_To": record_id("capture", first_id, name), "WARC_Profile": REVISIT_PROFILE}
    request = f"GET {uri or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    fields = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    return (
        record("request", record_id("request", page_id, name), "application/http; msgtype=request", request, uri, date, WARC_Concurrent_To=main)
        + record(kind, main, "application/http; msgtype=response", http + (payload if first_id is None else b""), uri, date, **more)
        + record("metadata", record_id("metadata", page_id, name), "application/warc-fields", fields, uri, date, WARC_Concurrent_To=main)
    )


def write_archives(pages: DataFrame, min_bytes: int = 0, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page to archives in the shared output folder; returns the list of files.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the least id holds the
    payload and the others refer to it.  A null page is an empty payload.  Payloads that occur more
    than once are listed in a table first, so Spark sees its size, and can split a payload that a
    large part of all pages share.
    """
    body = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    sums = rows.filter(F.length("payload") >= min_bytes).groupBy(F.sha1("payload").alias("sum")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated = written(sums.filter("n > 1").drop("n"), "repeated-payloads")
    first = F.when((F.length("payload") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.withColumn("sum", F.sha1("payload")).join(repeated, "sum", "left").select("id", "url", "payload", first.alias("first"))
    folder = new_run_dir(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    path, out = create(folder, ".warc.gz")
                data = capture(*(x.as_py() for x in row), date)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path]})
                    out, size = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return written(marked.mapInArrow(write, "path string"), "archive-list")


def records(source: io.BufferedIOBase, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, compressed or not; digest and size are taken of the payload as read.

    A revisit has no payload of its own: its digest is the one it names and its size that of the
    HTTP header it repeats.
    """
    start = source.read(2)
    source.seek(0)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=source) if start == b"\x1f\x8b" else source, 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        headers = _headers(stream)
        body = stream.read(int(headers["content-length"]))
        row = dict.fromkeys(_RECORD_ARROW.names) | {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
        }
        if row["record_type"] in ("response", "revisit"):
            head, _, payload = body.partition(b"\r\n\r\n")
            row["payload_bytes"], row["payload_digest"] = len(payload), digest(payload)
            if row["record_type"] == "revisit":
                http = _headers(io.BytesIO(head.partition(b"\r\n")[2]))
                row["payload_bytes"] = int(http.get("content-length", 0))
                row["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            elif keep_payload:
                row["payload"] = payload
        elif row["record_type"] == "metadata":
            row["page_id"] = _headers(io.BytesIO(body)).get("page-id")
        yield row


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_archives(files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the listed archives, each file streamed by one task."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with open_file(path) as source:
                    for row in records(source, keep_payload):
                        rows.append(row)
                        size += 500 + len(row["payload"] or b"")
                        if size > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(parse, RECORD)


def assemble(found: DataFrame) -> DataFrame:
    """One row per capture: capture_id, and its response (or revisit), request and metadata records as structs.

    A record belongs to the capture that its concurrent-to id names, or to its own.  Missing records
    are null; records repeated under one id count once.
    """
    kinds = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    whole = F.struct(*(f.name for f in RECORD))
    parts = [F.first(F.when(F.col("record_type").isin(k), whole), ignorenulls=True).alias(name) for name, k in kinds.items()]
    return found.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back and describe each page's capture.

    Pages that share both id and payload are one capture.
    """
    pages = read(spark, tables_dir, "pages")
    id_type = pages.schema["page_id"].dataType
    captures = assemble(read_archives(write_archives(pages), keep_payload=False))
    rows = written(captures.select("capture_id", F.col("metadata.page_id").cast(id_type).alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("target")), "captures")
    targets = rows.select("target").dropna().distinct().withColumnRenamed("target", "capture_id")
    revisited = written(rows.join(targets, "capture_id").select(F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to")), "revisited-captures")
    return rows.join(revisited, "target", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
