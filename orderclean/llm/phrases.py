"""Collocations: phrases of two or three words that occur together far more often than their parts suggest.

Words and phrases are counted per language.  Each task reads its texts once and counts, for every word, the
path of up to two words behind it, in a trie over word ids.  Below the trie's first level the paths lie in
hash containers; a container that grows too large bursts into one container per next word.  When the trie is
full its subtrees leave as sorted runs, cut by the first two words of a path into prefix partitions.  Spark
brings the runs of a partition together, and they are merged there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderclean.llm.common import binary_values, read, written

MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2_000
SLICES = 64
UNKNOWN = "und"

# Memory of one task's tries: paths they may hold before subtrees leave, and those in a container before it bursts.
MAX_PATHS = 900_000
BURST_PATHS = 4_096
ID_BITS = 21
MAX_WORDS = 900_000
# Bytes of text that are counted at once, and that wait to be counted together.
CHUNK = 1 << 21
WAITING = 4 * CHUNK
PARTITIONS_PER_TASK = 2

# Marks the end of a piece; this byte never occurs in UTF-8.  Tabs separate words, as spaces do.
END = b"\xff"
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")


def _cut(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``CHUNK`` bytes, cut before a space."""
    start = 0
    while 0 <= (end := text.find(b" ", start + CHUNK)):
        yield text[start:end]
        start = end
    yield text[start:]


def _split(paths: np.ndarray) -> list[np.ndarray]:
    """The three word ids of packed paths."""
    mask = (1 << ID_BITS) - 1
    return [paths >> 2 * ID_BITS, (paths >> ID_BITS) & mask, paths & mask]


class PhraseTrie:
    """Counts of word paths of one language: each word with the two words behind it, fewer at the end of a piece."""

    def __init__(self) -> None:
        self._clear()
        self.waiting: list[bytes] = []

    def _clear(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[END]  # id 0 ends a piece
        self.containers: dict[int, dict[int, int] | dict[int, Counter]] = {}
        self.paths = 0

    def add(self, text: bytes) -> None:
        """Take in a text, to be counted with the next ones."""
        self.waiting.append(text.lower().translate(_MARKS))

    def count(self) -> Iterator[None]:
        """Count all waiting texts; the trie may be emptied after each chunk.

        The last two words of a chunk start paths that go on in the next one, so they are counted there.
        """
        text, self.waiting, last = END.join([*self.waiting, END]), [], []
        for chunk in _cut(text):
            words = last + chunk.replace(END, b" \xff ").split()
            self._insert_all(np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)))
            last = words[-2:]
            yield

    def _insert_all(self, ids: np.ndarray) -> None:
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        paths = first << 2 * ID_BITS | second << ID_BITS | np.where(second == 0, 0, third)
        paths = np.sort(paths[first != 0])
        firsts = paths >> 2 * ID_BITS
        starts = np.flatnonzero(np.diff(firsts, prepend=-1))
        listed = paths.tolist()
        for word, start, end in zip(firsts[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(listed)]):
            self._insert(word, listed[start:end])

    def _insert(self, word: int, paths: list[int]) -> None:
        """Count sorted paths that begin with ``word``."""
        node = self.containers.setdefault(word, Counter())
        if isinstance(node, Counter):
            before = len(node)
            node.update(paths)
            self.paths += len(node) - before
            if len(node) > BURST_PATHS:
                burst: dict[int, Counter] = defaultdict(Counter)
                for path, n in node.items():
                    burst[path >> ID_BITS][path] = n
                self.containers[word] = burst
            return
        for prefix, behind in groupby(paths, lambda path: path >> ID_BITS):
            before = len(node[prefix])
            node[prefix].update(behind)
            self.paths += len(node[prefix]) - before

    def runs(self, partitions: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """All subtrees as sorted runs, and an empty trie: partition, its words, and paths over these with their counts.

        A path lies in the partition of its first two words, so that a frequent word is spread.  The count
        of each word alone is a path too, and the path without words counts all words.
        """
        containers = [c for node in self.containers.values() for c in ([node] if isinstance(node, Counter) else node.values())]
        paths = np.fromiter(chain.from_iterable(containers), np.int64, self.paths)
        counts = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, self.paths)
        names = list(self.ids)
        self._clear()
        alone = np.bincount(paths >> 2 * ID_BITS, counts, len(names)).astype(np.int64)
        alone[0] = alone.sum()
        used = np.flatnonzero(alone)
        longer = (paths >> ID_BITS) & ((1 << ID_BITS) - 1) != 0
        paths, counts = np.concatenate([used << 2 * ID_BITS, paths[longer]]), np.concatenate([alone[used], counts[longer]])

        order = sorted(range(1, len(names)), key=names.__getitem__)
        rank = np.zeros(len(names), np.int64)
        rank[order] = np.arange(1, len(names))
        names = [END, *(names[i] for i in order)]
        hashes = np.fromiter(map(crc32, names), np.uint64, len(names))
        first, second, third = (rank[ids] for ids in _split(paths))
        home = (hashes[first] * np.uint64(31) + hashes[second]) % np.uint64(partitions)
        paths = first << 2 * ID_BITS | second << ID_BITS | third
        by_home = np.lexsort((paths, home))
        paths, counts, home = paths[by_home], counts[by_home], home[by_home]
        starts = np.flatnonzero(np.diff(home.astype(np.int64), prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(home)]):
            own, numbered = np.unique(np.concatenate([[0], *_split(paths[start:end])]), return_inverse=True)
            a, b, c = numbered[1:].reshape(3, -1)
            packed = a << 2 * ID_BITS | b << ID_BITS | c
            yield int(home[start]), b"\n".join([names[i] for i in own.tolist()]), packed.tobytes(), counts[start:end].tobytes()


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts.  A stable sort merges runs that are sorted already."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _merged(runs: Iterable[tuple[bytes, bytes, bytes]], min_count: int) -> Iterator[tuple[int, bytes, int]]:
    """Number of words, text and count of every phrase with ``min_count`` occurrences in the runs of one partition.

    The empty phrase, of no words, stands for all word occurrences.
    """
    ids: defaultdict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    ids[END]
    pairs, thirds, counts = [], [], []
    for names, paths, n in runs:
        own = np.fromiter(map(ids.__getitem__, names.split(b"\n")), np.int64)
        first, second, third = (own[i] for i in _split(np.frombuffer(paths, np.int64)))
        pairs.append(first << 32 | second)
        thirds.append(third)
        counts.append(np.frombuffer(n, np.int64))
    names = list(ids)
    pair, third, n = map(np.concatenate, (pairs, thirds, counts))
    prefixes, totals = _added_up(pair, n)
    for prefix, total in zip(prefixes[totals >= min_count].tolist(), totals[totals >= min_count].tolist()):
        phrase = [names[i] for i in (prefix >> 32, prefix & 0xFFFFFFFF) if i]
        yield len(phrase), b" ".join(phrase), total
    # Only behind a frequent pair can a third word make a frequent phrase.
    at = np.searchsorted(prefixes, pair)
    likely = (totals[at] >= min_count) & (third != 0)
    found, totals = _added_up(at[likely] << 32 | third[likely], n[likely])
    for key, total in zip(found[totals >= min_count].tolist(), totals[totals >= min_count].tolist()):
        prefix = int(prefixes[key >> 32])
        yield 3, b" ".join([names[prefix >> 32], names[prefix & 0xFFFFFFFF], names[key & 0xFFFFFFFF]]), total


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, phrase, n) for every word and every phrase of two or three words that occurs ``min_count`` times.

    Only A-Z is put into small letters.  Phrases don't cross the marks ``.,;:!?`` or line ends.  The empty
    phrase counts all words of its language.  A null language counts as ``und``; null and empty texts have no
    words.  Repeated rows count each time, and other columns don't matter.
    """
    schema = pa.schema({"lang": pa.string(), "words": pa.int32(), "phrase": pa.string(), "n": pa.int64()})
    partitions = PARTITIONS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)

        def spilled(language: str) -> Iterator[pa.RecordBatch]:
            for part, *run in tries[language].runs(partitions):
                yield pa.record_batch([pa.array([language]), pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in run)], ["lang", "part", "names", "paths", "counts"])

        def counted() -> Iterator[pa.RecordBatch]:
            for language, trie in tries.items():
                for _ in trie.count():
                    if len(trie.ids) > MAX_WORDS:
                        yield from spilled(language)
                    if sum(t.paths for t in tries.values()) > MAX_PATHS:
                        yield from spilled(max(tries, key=lambda k: tries[k].paths))

        waiting = 0
        for batch in batches:
            for language, value in zip(batch.column("lang").to_pylist(), binary_values(batch, "text")):
                tries[language].add(value or b"")
                waiting += len(value or b"")
                if waiting > WAITING:
                    yield from counted()
                    waiting = 0
        yield from counted()
        for language in tries:
            yield from spilled(language)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in zip(*(c.to_pylist() for c in batch.columns)))
        for (language, _), group in groupby(runs, itemgetter(0, 1)):
            found = [(language, words, phrase.decode(), n) for words, phrase, n in _merged((run[2:] for run in group), min_count)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    runs = source.mapInArrow(count, "lang string, part int, names binary, paths binary, counts binary")
    together = runs.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return together.mapInArrow(merge, "lang string, words int, phrase string, n long")


def _exact(count: str) -> Column:
    """A count as a decimal, whose products don't overflow a long."""
    return F.col(count).cast("decimal(19,0)")


def scored(counts: DataFrame) -> DataFrame:
    """(lang, words, phrase, a, l, r, score) of every phrase of several words, by its weakest cut.

    A cut divides a phrase into two parts found ``l`` and ``r`` times; ``a`` times together make the score
    1,000,000 * a * a / (l * r), rounded down.  Between equal scores the cut after fewer words counts.
    ``counts`` is a written table, so Spark can split the parts found in very many phrases.
    """
    names = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(names, start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))
    rows = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, count in (("left", "l"), ("right", "r")):
        rows = rows.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    rows = rows.withColumns({"above": _exact("a") * _exact("a") * F.lit(1_000_000), "below": _exact("l") * _exact("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    return rows.groupBy("lang", "words", "phrase", "a").agg(weakest.alias("cut")).select("lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longer): pairs of words inside phrases of three, with the count of the most frequent one."""
    names = F.split("phrase", " ")
    pairs = F.array(*(F.array_join(F.slice(names, k, 2), " ") for k in (1, 2)))
    return counts.filter("words = 3").select("lang", F.explode(pairs).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score, as ``scored`` has them.

    ``n`` counts all words of the language.  A pair of words is left out if half or more of its occurrences
    lie in one longer phrase that is frequent itself.  Equal scores are ranked by count, then by the phrase's bytes.
    """
    counts = written(phrase_counts(docs, min_count=min_count), "phrase-counts")
    longer = _inside_longer(counts)
    rows = scored(counts).join(longer, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {COVERED_PERCENT} * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each language is ranked in slices first, so that the last step sees a bounded number of its phrases.
    slices = Window.partitionBy("lang", F.crc32(F.col("phrase").cast("binary")) % SLICES).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(slices)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(counts.filter("words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of the documents of each language."""
    return collocations(read(spark, tables_dir, "documents"))
