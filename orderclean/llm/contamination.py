"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton holds every word sequence that occurs in an item.  A text's words are streamed through
it while the length of the longest match ending at each word is tracked.  Where the match is at least
a window long, or covers a whole shorter item, the words are part of a test item.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.llm.common import binary_values, free_name, read, written

WINDOW = 13
MAX_COVERED_PERCENT = 5
BLOCK_BYTES = 20_000_000
LISTED_MOVES = 24

# Digits, letters and everything outside ASCII are word characters; A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def fold_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for null."""
    return (text or b"").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of test items, with the items behind each window.

    States and moves are numbers in flat arrays, some 60 bytes a word.  The moves of a state form a
    linked list; states with many of them also get a table.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> None:
        self.window = window
        self.words: dict[bytes, int] = {}
        self.link, self.length, self.last_move = array("i", [-1]), array("i", [0]), array("i", [-1])
        self.move_word, self.move_to, self.earlier_move = array("i"), array("i"), array("i")
        self.tables: dict[int, dict[int, int]] = {}
        self.ids: list[str | None] = []
        texts = []
        for item, text in items:
            words = array("i", [self.words.setdefault(w, len(self.words)) for w in fold_words(text)])
            if words:
                self.ids.append(item)
                texts.append(words)
                last = 0
                for word in words:
                    last = self._extend(last, word)
        self.shortest = min([window, *map(len, texts)])
        self.owner = array("i", [-1]) * len(self.link)
        self.owners: dict[int, set[int]] = {}
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(texts):
            state = 0
            for n, word in enumerate(words, 1):
                state = self.move_to[self._move(state, word)]
                if n >= window:
                    self._own(self._ending(state, window), item)
            if len(words) < window:
                self.whole.setdefault(self._ending(state, len(words)), []).append((len(words), item))
        self.whole_below = array("i", map(self._nearest_whole, range(len(self.link)))) if self.whole else None

    def _new(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.last_move.append(-1)
        return len(self.link) - 1

    def _moves(self, state: int) -> Iterator[int]:
        move = self.last_move[state]
        while move >= 0:
            yield move
            move = self.earlier_move[move]

    def _move(self, state: int, word: int) -> int:
        """The move from ``state`` by ``word``, or -1."""
        if state in self.tables:
            return self.tables[state].get(word, -1)
        move = self.last_move[state]
        while move >= 0 and self.move_word[move] != word:
            move = self.earlier_move[move]
        return move

    def _add_move(self, state: int, word: int, target: int) -> None:
        move = len(self.move_to)
        self.move_word.append(word)
        self.move_to.append(target)
        self.earlier_move.append(self.last_move[state])
        self.last_move[state] = move
        if state in self.tables:
            self.tables[state][word] = move
        elif sum(1 for _ in self._moves(state)) > LISTED_MOVES:
            self.tables[state] = {self.move_word[m]: m for m in self._moves(state)}

    def _extend(self, last: int, word: int) -> int:
        """The state of the item read so far plus ``word``; new words extend all its suffixes."""
        move = self._move(last, word)
        if move >= 0:
            return self._exact(last, word, move)
        state = self._new(self.length[last] + 1, 0)
        while last >= 0 and move < 0:
            self._add_move(last, word, state)
            last = self.link[last]
            move = self._move(last, word) if last >= 0 else -1
        if last >= 0:
            self.link[state] = self._exact(last, word, move)
        return state

    def _exact(self, source: int, word: int, move: int) -> int:
        """The state reached from ``source`` whose longest string is exactly one word longer, split off if needed."""
        target = self.move_to[move]
        if self.length[target] == self.length[source] + 1:
            return target
        split = self._new(self.length[source] + 1, self.link[target])
        for copied in list(self._moves(target)):
            self._add_move(split, self.move_word[copied], self.move_to[copied])
        self.link[target] = split
        while move >= 0 and self.move_to[move] == target:
            self.move_to[move] = split
            source = self.link[source]
            move = self._move(source, word) if source >= 0 else -1
        return split

    def _own(self, state: int, item: int) -> None:
        """Note that the window of ``state`` stands in ``item``; few windows stand in several."""
        first = self.owner[state]
        if first < 0:
            self.owner[state] = item
        elif first != item:
            self.owners.setdefault(state, {first}).add(item)

    def _ending(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of ``state``'s strings."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _nearest_whole(self, state: int) -> int:
        while state > 0 and state not in self.whole:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` inside windows or whole short items, and the ids of the items they belong to.

        Items without an id give spans only.  Only runs of known words that are long enough to hold a match are streamed.
        """
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        known = np.fromiter((i >= 0 for i in map(self.words.get, words, [-1] * len(words))), bool, len(words))
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            self._stream(words, start, end, spans, items)
        return spans, {self.ids[item] for item in items} - {None}

    def _stream(self, words: list[bytes], start: int, end: int, spans: list[tuple[int, int]], items: set[int]) -> None:
        state, matched = 0, 0
        for at in range(start, end):
            word = self.words[words[at]]
            move = self._move(state, word)
            while move < 0:
                state = self.link[state]
                matched = self.length[state]
                move = self._move(state, word)
            state = self.move_to[move]
            matched += 1
            if matched >= self.window:
                spans.append((at + 1 - self.window, at + 1))
                ending = self._ending(state, self.window)
                items |= self.owners.get(ending) or {self.owner[ending]}
            below = self.whole_below[state] if self.whole_below else 0
            while below:
                for length, item in self.whole[below]:
                    if length <= matched:
                        spans.append((at + 1 - length, at + 1))
                        items.add(item)
                below = self._nearest_whole(self.link[below])


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The test items in blocks of at most ``BLOCK_BYTES`` of text, or of one longer item; one block at least."""
    block: list[tuple[str | None, bytes | None]] = []
    size = 0
    rows = items.filter(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for item, value in rows.toLocalIterator():
        if block and size + len(value) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, bytes(value)))
        size += len(value)
    yield block


def _match(docs: DataFrame, block: list[tuple[str | None, bytes | None]], found: str, text: str, window: int) -> DataFrame:
    """``docs`` with the items of ``block`` added to what its column ``found`` already holds."""
    shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            before = batch.column(found).to_pylist()
            rows = []
            for value, earlier in zip(binary_values(batch, text), before):
                words = fold_words(value)
                spans, ids = automaton.find(words)
                if earlier:
                    spans += zip(earlier["starts"], earlier["ends"])
                    ids |= set(earlier["items"])
                spans = join_spans(spans)
                rows.append({"n_words": len(words), "n_hit": sum(e - s for s, e in spans), "starts": [s for s, _ in spans], "ends": [e for _, e in spans], "items": sorted(ids)})
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _FOUND_ARROW)], [n for n in batch.schema.names if n != found] + [found])

    return docs.mapInArrow(scan, docs.schema)


def _hits(docs: DataFrame, block: list[tuple[str | None, bytes | None]], text: str, window: int) -> DataFrame:
    """(digest, found) of each distinct text with a word of an item of ``block``, as a table."""
    texts = docs.select(F.col(text).alias("text"), F.lit(None).cast(FOUND).alias("found"))
    hit = _match(texts, block, "found", "text", window).filter("found.n_hit > 0")
    return written(hit.groupBy(F.md5("text").alias("digest")).agg(F.first("found").alias("found")), "contamination-hits")


def find_items(docs: DataFrame, items: DataFrame, found: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with a new column ``found``: n_words, n_hit, the spans of hit words and the ids of the items found.

    Items are matched in blocks of bounded size, one pass over the texts per block, so a test set of
    any size needs bounded memory: a full block takes some 400 MB while its automaton is built, once, and
    half of that in each Python worker.  Passes before the last read the texts and write only what they
    found, once per distinct text; the last one takes it up.  Null texts have no words; items without words match
    nothing; items that share an id count as one; those without an id are matched but not listed.
    """
    blocks = item_blocks(items, item_id, item_text)
    last, earlier = next(blocks), []
    for block in blocks:
        earlier.append(_hits(docs, last, text, window))
        last = block
    nothing = F.lit(None).cast(FOUND)
    if not earlier:
        return _match(docs.withColumn(found, nothing), last, found, text, window)
    digest = free_name(docs, "digest")
    parts = [F.flatten(F.collect_list(F.col("found")[name])).alias(name) for name in ("starts", "ends", "items")]
    merged = reduce(DataFrame.unionByName, earlier).groupBy(F.col("digest").alias(digest)).agg(*parts)
    known = merged.select(digest, F.struct(F.lit(0).alias("n_words"), F.lit(0).alias("n_hit"), "starts", "ends", "items").cast(FOUND).alias(found))
    given = docs.join(written(known, "contamination-known"), F.md5(F.col(text)) == F.col(digest), "left").drop(digest)
    return _match(given, last, found, text, window)


def over_limit(found: str, percent: int = MAX_COVERED_PERCENT) -> Column:
    """True where at least ``percent`` of a text's words, and at least one, belong to test items."""
    hit, words = F.col(found)["n_hit"], F.col(found)["n_words"]
    return (hit > 0) & (100 * hit >= percent * words)


def cut_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """``text`` without the words of the given spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def cut_items(docs: DataFrame, items: DataFrame, text: str = "text", percent: int = 0, **names: str) -> DataFrame:
    """``docs`` with the words of test items removed from every text that reaches the coverage limit."""
    found = free_name(docs, "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = []
            for value, hit in zip(binary_values(batch, text), batch.column(found).to_pylist()):
                over = hit["n_hit"] and 100 * hit["n_hit"] >= percent * hit["n_words"]
                texts.append(cut_spans(value, hit["starts"], hit["ends"]).decode() if over else value and value.decode())
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns[:-1], batch.schema.names[:-1])

    return find_items(docs, items, found, text, **names).mapInArrow(cut, docs.schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", percent: int = MAX_COVERED_PERCENT, **names: str) -> DataFrame:
    """``docs`` without the texts that reach the coverage limit; the others and all columns stay as they are."""
    found = free_name(docs, "found")
    return find_items(docs, items, found, text, **names).filter(~over_limit(found, percent)).drop(found)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark items, the items found and whether it is contaminated."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = find_items(docs, read(spark, tables_dir, "benchmark"), "found")
    return rows.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        over_limit("found").alias("contaminated"),
    )
