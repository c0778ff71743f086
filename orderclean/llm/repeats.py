"""Removal of long repeated byte strings by merging Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes is filed under its anchor, the substring of ``ANCHOR`` bytes with the
least hash, so equal strings share an anchor.  Neighbouring strings with one anchor form a passage.
Passages whose anchor occurs only once are left out; the others meet by anchor.  An anchor of very many
passages would bring them all to one place, so theirs are split into single strings, which meet by hash.

There, passages are packed into shards and each shard gets its own Burrows-Wheeler transform, over
symbols of ``SYMBOL`` bytes.  The transforms are merged by refining their interleave: each round puts
the symbol before every suffix in front of it, which orders the merged suffixes by one symbol more
without sorting them again.  Marks kept where neighbours differ give the common prefixes: once they
span ``LENGTH`` bytes, every interval of two or more suffixes is a repeated string.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import binary_values, read, written

LENGTH = 400
ANCHOR = 200
SYMBOL = 50
PIECE_BYTES = 2_000_000
SHARD_BYTES = 250_000
CHUNK_BYTES = 1_000_000
ROW_BYTES = 50
CROWDED_PASSAGES = 2_000
MAX_KNOWN_STRINGS = 1_000_000
PLACE_BITS = np.uint64(30)

_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of the ``n`` bytes from each position on, put together from halves."""
    if len(data) < n:
        return np.empty(0, np.uint64)
    level, size, whole, done = _BYTES[data], 1, None, 0
    while done < n:
        if n & size:
            part = level[done:]
            whole = part if whole is None else _pair(whole[: len(part)], part)
            done += size
        if done < n:
            level, size = _pair(level[:-size], level[size:]), 2 * size
    return whole[: len(data) - n + 1]


def passages(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchor hash, text number, first start and number of starts of every passage of the texts."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), ANCHOR)
    span = LENGTH - ANCHOR + 1
    if len(hashes) < span:
        return tuple(np.empty(0, d) for d in (np.uint64, np.int64, np.int64, np.int64))
    least = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(hashes) - span + 1], least[span - size :])
    anchor = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= ends[text]
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    counts = np.add.reduceat(inside, change)
    change, counts = change[counts > 0], counts[counts > 0]
    owner = text[change]
    return hashes[anchor[change]], owner, change - (ends - lengths)[owner], counts


class Shard:
    """Suffix order and Burrows-Wheeler transform of some passages.

    Read in steps of ``SYMBOL`` bytes, a passage is as many sequences of symbols as a symbol has
    bytes.  Each ends in a terminator of its own, numbered in order.
    """

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        ends = np.cumsum(lengths)
        hashes = gram_hashes(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8), SYMBOL)
        n = int(ends[-1])
        place = np.arange(n)
        text = np.repeat(np.arange(len(texts)), lengths)
        self.last = ends[text] - 1 - place < SYMBOL
        self.terminators = int(self.last.sum())
        self.symbol = np.zeros(n, np.uint64)
        self.symbol[: len(hashes)] = hashes
        self.symbol |= np.uint64(1)
        self.symbol[self.last] = 0
        rank = np.unique(self.symbol, return_inverse=True)[1] + self.terminators
        rank[self.last] = np.arange(self.terminators)
        step = SYMBOL
        while True:
            after = np.zeros(n, np.int64)
            after[:-step or None] = rank[step:] if step < n else 0
            after[rank < self.terminators] = 0
            key = rank * (2 * n + 1) + after
            self.order = np.argsort(key)
            new = np.diff(key[self.order], prepend=-1) != 0
            if new.all():
                break
            ranks = np.cumsum(new) - 1
            rank = np.empty(n, np.int64)
            rank[self.order] = ranks
            step *= 2
        first = place - (ends - lengths)[text] < SYMBOL
        before = np.where(first, 0, self.symbol[place - SYMBOL])
        self.transform = before[self.order]


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of small whole numbers in stable order; sorting keys and places as one number is several times faster."""
    bits = len(keys).bit_length()
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def merged_repeats(shards: list[Shard], symbols: int = LENGTH // SYMBOL) -> list[np.ndarray]:
    """For each shard, whether the string of ``symbols`` symbols at each position also starts anywhere else."""
    sizes = [len(s.order) for s in shards]
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    codes = np.unique(np.concatenate([s.transform for s in shards]), return_inverse=True)[1]
    codes += int(all((s.transform != 0).all() for s in shards))
    ended = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.terminators for s in shards])
    block = np.zeros(len(interleave), np.int64)
    for _ in range(symbols):
        before = np.empty(len(interleave), np.int64)
        before[np.argsort(interleave, kind="stable")] = codes
        going = np.flatnonzero(before)
        going = going[_stable_order(before[going])]
        differs = (np.diff(before[going], prepend=-1) != 0) | (np.diff(block[going], prepend=-1) != 0)
        interleave = np.concatenate([ended, interleave[going]])
        block = np.cumsum(np.concatenate([np.ones(len(ended), bool), differs]))
    repeated = np.bincount(block)[block] > 1
    found = []
    for k, shard in enumerate(shards):
        at = np.empty(len(shard.order), bool)
        at[shard.order] = repeated[interleave == k]
        found.append(at)
    return found


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each passage, whether the string from each of its starts on also stands elsewhere in the passages."""
    groups, size = [[]], 0
    for text in texts:
        if size > SHARD_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text)
    flags = []
    for group, found in zip(groups, merged_repeats([Shard(g) for g in groups])):
        at = 0
        for text in group:
            flags.append(found[at : at + len(text) - LENGTH + 1])
            at += len(text) + 1
    return flags


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of every run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in parts of about ``PIECE_BYTES`` of text."""
    for batch in batches:
        texts = [t or b"" for t in binary_values(batch, text)]
        start, size = 0, 0
        for i, value in enumerate(texts):
            size += len(value)
            if size >= PIECE_BYTES or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """(row, repeated, crowded): each row's anchors of two or more passages, and those of very many, for texts of (row, text)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _pieces(batches, "text"):
            anchor, text, _, _ = passages(values)
            order = np.lexsort((anchor, text))
            anchor, text = anchor[order], text[order]
            first = np.flatnonzero((np.diff(anchor, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
            counts = np.diff(first, append=len(anchor))
            columns = [batch.column("row").take(pa.array(text[first])), pa.array(anchor[first].view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "anchor", "n"])

    schema = T.StructType([texts.schema["row"], T.StructField("anchor", T.LongType()), T.StructField("n", T.LongType())])
    found = written(texts.mapInArrow(anchors, schema), "anchors")
    counted = written(found.groupBy("anchor").agg(F.sum("n").alias("passages")).filter("passages > 1"), "repeated-anchors")
    crowded = F.when(F.col("passages") > CROWDED_PASSAGES, F.col("anchor"))
    return found.join(counted, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("repeated"), F.collect_set(crowded).alias("crowded"))


def candidates(docs: DataFrame) -> DataFrame:
    """(anchor, row, start, n, passage) of what has to meet, by anchor, for docs of (row, text).

    Texts without a repeated anchor are left out before their passages are cut.  Passages that are equal
    within one task need no comparison: all their strings repeat.  Only one of them goes on to meet the
    rest, so groups of copies shrink before they are shuffled.  Settled passages have no bytes.  Strings
    of crowded anchors have their own hash as anchor and a name as bytes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        repeated = np.empty(0, np.uint64)
        for batch, values in _pieces(batches, "text"):
            anchor, text, start, count = passages(values)
            anchor = anchor.view(np.int64)
            shared, crowded = (batch.column(name).flatten().to_numpy() for name in ("repeated", "crowded"))
            chosen = np.flatnonzero(np.isin(anchor, shared))
            many = np.isin(anchor, crowded)
            rows = batch.column("row").to_pylist()
            out, split = [], []
            for a, t, s, n, m in zip(*(x[chosen].tolist() for x in (anchor, text, start, count, many))):
                passage = values[t][s : s + n + LENGTH - 1]
                name = hashlib.blake2b(passage, digest_size=16).digest()
                known = seen.get(name)
                if known is None:
                    seen[name] = (rows[t], s)
                    (split if m else out).append((a, rows[t], s, n, passage))
                else:
                    out.append((_anywhere(rows[t], s), rows[t], s, n, None))
                    if known:
                        out.append((_anywhere(*known), *known, n, None))
                        seen[name] = ()
            if split:
                strings, repeated = _split_strings(split, repeated)
                out += strings
            yield _candidate_batch(out)

    schema = T.StructType([T.StructField("anchor", T.LongType()), docs.schema["row"], T.StructField("start", T.LongType()), T.StructField("n", T.LongType()), T.StructField("passage", T.BinaryType())])
    shared = written(repeated_anchors(docs.select("row", "text")), "rows-with-repeated-anchors")
    return docs.join(shared, "row").mapInArrow(find, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, start, end) of the byte spans covered by repeated strings, for docs of (row, text)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > CHUNK_BYTES and row["anchor"] != waiting[-1]["anchor"]:
                    yield _span_batch(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += ROW_BYTES + len(row["passage"] or b"")
        yield _span_batch(waiting)

    met = candidates(docs).repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "row string, start long, end long")


def _anywhere(row: str, start: int) -> int:
    """A place to send a settled passage to, which spreads copies over all tasks."""
    return zlib.crc32(f"{start}/{row}".encode())


def _split_strings(passages: list[tuple], repeated: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Candidate rows for the single strings of some passages, and the hashes of strings known to repeat.

    Strings that repeat here or are known to are settled.  One of each new string goes on to meet the
    rest, so a string that stands in very many passages still sends few rows.
    """
    hashes = [gram_hashes(np.frombuffer(p[-1], np.uint8), LENGTH) for p in passages]
    strings, first, place, counts = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
    known = np.isin(strings, repeated)
    settled = (known | (counts > 1))[place]
    sent = np.zeros(len(place), bool)
    sent[first[~known]] = True
    rows, at = [], 0
    for (anchor, row, start, n, _), own in zip(passages, hashes):
        rows += [(_anywhere(row, start + a), row, start + a, b - a + 1, None) for a, b in _runs(settled[at : at + n])]
        going = np.flatnonzero(sent[at : at + n])
        rows += [(h, row, start + i, 1, struct.pack("<qq", anchor, h)) for i, h in zip(going.tolist(), own.view(np.int64)[going].tolist())]
        at += n
    again = strings[counts > 1]
    return rows, np.union1d(repeated, again) if len(repeated) < MAX_KNOWN_STRINGS else again


def _candidate_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "row", "start", "n", "passage"])


def _span_batch(rows: list[dict]) -> pa.RecordBatch:
    """Spans of the strings repeated among passages that hold all rows of their anchors."""
    spans = [(r["row"], r["start"], r["start"] + r["n"] + LENGTH - 1) for r in rows if r["passage"] is None]
    by_passage: dict[bytes, list[dict]] = {}
    for row in rows:
        if row["passage"] is not None:
            by_passage.setdefault(row["passage"], []).append(row)
    different: dict[int, int] = {}
    for same in by_passage.values():
        different[same[0]["anchor"]] = different.get(same[0]["anchor"], 0) + 1
        if len(same) > 1:
            spans += [(r["row"], r["start"], r["start"] + r["n"] + LENGTH - 1) for r in same]
    compared = [(passage, same) for passage, same in by_passage.items() if different[same[0]["anchor"]] > 1 and len(passage) >= LENGTH]
    if compared:
        for (_, same), flags in zip(compared, repeated_starts([p for p, _ in compared])):
            spans += [(r["row"], r["start"] + a, r["start"] + b + LENGTH) for a, b in _runs(flags) for r in same[:1] if len(same) == 1]
    columns = list(zip(*spans)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["row", "start", "end"])


def cut_repeats(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; kept is what is left of the text, in bytes.

    A string counts as repeated if it also starts at any other place of any text, the same text
    included; all strings are judged before anything is removed.  Null texts are empty.  Rows are told
    apart by id and text, so rows that share an id may differ, and copies of a row get equal results.
    """
    row = F.concat_ws("/", F.hex(F.xxhash64(text)), F.col(id_column).cast("string"))
    numbered = docs.select(row.alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(numbered).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # One query with the same columns of the texts in both joins by row, so that Spark shuffles the texts once for both.
    rows = numbered.join(spans, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(binary_values(batch, "text"), batch.column("spans").to_pylist()):
                value, kept, at, n = value or b"", [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or []):
                    if start > at or not n:
                        kept.append(value[at:start])
                        n += 1
                    at = max(at, end)
                kept = b"".join([*kept, value[at:]])
                out.append((len(value), len(value) - len(kept), n, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([numbered.schema["id"], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its bytes, those removed as repeated, the removed runs and a digest of the rest."""
    rows = cut_repeats(read(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
