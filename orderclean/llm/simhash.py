"""SimHash near-duplicates by meeting in the middle of Hamming balls.

Two fingerprints at most three bits apart differ somewhere; of three overlapping 22-bit blocks that
cover all 64 bits, at least one holds a differing bit, so with that block erased at most two
differing bits are left.  Every fingerprint therefore emits, for each erased block, all variants of
the other 42 bits within half of two: itself and each single flip.  Fingerprints that meet at a
variant are verified and linked, and links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import binary_values, free_name, read, written
from orderclean.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
BLOCK_BITS = 22
REST_BITS = 64 - BLOCK_BITS
BLOCK_SHIFTS = (0, 21, 42)
VARIANTS = len(BLOCK_SHIFTS) * (REST_BITS + 1)
CHUNK_ROWS = 20_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(v) for v in binary_values(batch, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())]))


def _rotated(value: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return (value >> shift) | (value << (np.uint64(64) - shift & np.uint64(63)))


def meeting_links(variant: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, other) that join all fingerprints of each variant that are at most three bits apart.

    Within a variant the fingerprints still differ in the erased block.  There the ball is completed:
    each one also visits the block values near its own, up to two flips in all.  Whoever comes to a
    point with at most one flip is within three bits of everybody there, so one link per visitor
    suffices and no pairs are listed.
    """
    one = np.uint64(1)
    shift = np.array(BLOCK_SHIFTS, np.uint64)[variant >> REST_BITS]
    turned = _rotated(prints, shift)
    block = turned & np.uint64((1 << BLOCK_BITS) - 1)
    flips = (turned >> np.uint64(BLOCK_BITS) != variant.astype(np.uint64) & np.uint64((1 << REST_BITS) - 1)).astype(np.uint64)
    group = np.cumsum(np.diff(variant, prepend=variant[:1]) != 0).astype(np.uint64)
    base = group << np.uint64(BLOCK_BITS)
    near = np.flatnonzero(flips == 0)
    singles = one << np.arange(BLOCK_BITS, dtype=np.uint64)
    i, j = np.triu_indices(BLOCK_BITS, 1)
    doubles = singles[i] | singles[j]
    everyone = np.arange(len(prints))
    point = np.concatenate([base | block, ((base | block)[:, None] ^ singles).ravel(), ((base | block)[near, None] ^ doubles).ravel()])
    who = np.concatenate([everyone, np.repeat(everyone, len(singles)), np.repeat(near, len(doubles))])
    cost = np.concatenate([flips, np.repeat(flips + one, len(singles)), np.full(len(near) * len(doubles), 2, np.uint64)])
    order = np.argsort(point << np.uint64(2) | cost, kind="stable")
    point, who, cost = point[order], who[order], cost[order]
    first = np.flatnonzero(np.diff(point, prepend=point[:1] + one) != 0)
    hub = np.repeat(first, np.diff(first, append=len(point)))
    linked = (cost[hub] <= 1) & (prints[who] != prints[who[hub]])
    node, other = prints[who[linked]], prints[who[hub[linked]]]
    verified = np.bitwise_count(node ^ other) <= 3
    pairs = np.unique(np.stack([node[verified], other[verified]], 1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_links(prints: DataFrame) -> DataFrame:
    """(node, other) links between distinct fingerprints at most three bits apart, enough to connect all of them."""
    number = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))
    spread = prints.select("fingerprint", number.alias("n"))
    block = F.floor(F.col("n") / (REST_BITS + 1)).cast("int")
    flip = F.col("n") % (REST_BITS + 1)
    turned = F.lit(None).cast("long")
    for k, shift in enumerate(BLOCK_SHIFTS):
        rotated = F.shiftrightunsigned("fingerprint", shift).bitwiseOR(F.shiftleft("fingerprint", 64 - shift)) if shift else F.col("fingerprint")
        turned = F.when(block == k, rotated).otherwise(turned)
    rest = F.shiftrightunsigned(turned, BLOCK_BITS)
    flipped = F.when(flip == REST_BITS, rest).otherwise(rest.bitwiseXOR(F.expr(f"shiftleft(1L, n % {REST_BITS + 1})")))
    variant = (block.cast("long") * (1 << REST_BITS)).bitwiseOR(flipped)
    dealt = spread.select(variant.alias("variant"), "fingerprint").repartition("variant").sortWithinPartitions("variant")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            waiting.append((batch.column("variant").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)))
            variants, values = (np.concatenate(x) for x in zip(*waiting))
            complete = np.searchsorted(variants, variants[-1]) if len(variants) else 0
            met = _met(variants[:complete], values[:complete])
            yield from _link_batches(*met)
            waiting = [(variants[complete:], values[complete:])]
        if waiting:
            yield from _link_batches(*_met(*waiting[0]))

    return dealt.mapInArrow(links, "node long, other long").distinct()


def _met(variants: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of sorted variants that two or more fingerprints share."""
    same = variants[1:] == variants[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False) if len(variants) else np.empty(0, bool)
    return variants[shared], values[shared]


def _link_batches(variants: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links in parts of about ``CHUNK_ROWS`` rows that never cut a variant."""
    start = 0
    while start < len(variants):
        end = np.searchsorted(variants, variants[min(start + CHUNK_ROWS, len(variants)) - 1], "right")
        node, other = meeting_links(variants[start:end], values[start:end])
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(other.view(np.int64))], ["node", "other"])
        start = end


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component) of every row; component is the least id linked to it in any number of steps.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows with a null id are
    linked too but never name a component, unless it has no other id.
    """
    prints = written(fingerprints(docs, id_column, text), "simhash-prints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    links = written(near_links(distinct.select("fingerprint")), "simhash-links")
    labels = connected_components(links)
    labelled = written(distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("label", "fingerprint").alias("label")), "simhash-labels")
    roots = labelled.groupBy("label").agg(F.min("least").alias("component"))
    named = written(labelled.join(roots, "label").select("fingerprint", "component"), "simhash-components")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one text of each group of near-duplicates: the one with the least id.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    gone = free_name(docs, "gone")
    others = near_duplicates(docs, id_column, text).filter("id <> component").select(F.col("id").alias(gone))
    return docs.join(written(others, "simhash-copies"), F.col(id_column) == F.col(gone), "left_anti")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    rows = near_duplicates(read(spark, tables_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
