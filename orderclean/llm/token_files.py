"""Token ids in compact binary files, coded by a range asymmetric numeral system.

A file holds a run of documents in order.  One static frequency table per file serves all of its
blocks.  A block interleaves many coders, which numpy runs side by side, and its directory entry
keeps the place where it starts and a checksum; the coders' states at that point lead its data.  So
any block can be decoded alone, and blocks can be decoded in parallel.

Layout: ``magic | blocks | directory | length of the directory``.  The directory is three Arrow
streams: frequencies (token, frequency), blocks (offset, size, tokens, lanes, crc32) and documents
(id, tokens).
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderclean.llm.common import binary_values, read, written
from orderclean.llm.files import create, open_file
from orderclean.session import new_run_dir

MAGIC = b"TOKRANS1"
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 4096
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 23
# Words whose ids a Python worker keeps, and those it still keeps once there are more: the first ones, as frequent words come early.
KNOWN_WORDS = 500_000
LASTING_WORDS = 150_000


def frequencies(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and their frequencies scaled to a sum of 2^SCALE_BITS, each at least 1."""
    symbols, counts = np.unique(tokens, return_counts=True)
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct tokens in one file")
    scaled = np.maximum(1, counts * total // max(1, counts.sum()))
    while (excess := int(scaled.sum()) - total) > 0:
        room = scaled - 1
        scaled -= np.minimum(room, -(-room * excess // max(1, int(room.sum()))))
    if len(scaled):
        scaled[counts.argmax()] += total - scaled.sum()
    return symbols, scaled.astype(np.uint64)


def encode_block(codes: np.ndarray, freq: np.ndarray) -> tuple[bytes, int]:
    """Code numbers of tokens (places in ``freq``) as bytes, and the number of interleaved coders."""
    lanes = int(min(LANES, max(1, len(codes) // 64)))
    first = np.cumsum(freq) - freq
    state = np.full(lanes, LOW, np.uint64)
    spilled = []
    for start in range((len(codes) - 1) // lanes * lanes, -1, -lanes):
        code = codes[start : start + lanes]
        f, x = freq[code], state[: len(code)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        spilled.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        quotient = x // f
        state[: len(code)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + first[code]
    return b"".join([state.astype("<u8").tobytes(), *(s.tobytes() for s in reversed(spilled))]), lanes


def decode_block(data: bytes, lanes: int, n: int, freq: np.ndarray) -> np.ndarray:
    """The ``n`` code numbers behind a block's bytes."""
    state = np.frombuffer(data, "<u8", lanes).copy()
    words = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
    first = np.cumsum(freq) - freq
    code_at = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    codes, at = np.empty(n, np.uint32), 0
    for start in range(0, n, lanes):
        x = state[: min(lanes, n - start)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        code = code_at[slot]
        x = freq[code] * (x >> np.uint64(SCALE_BITS)) + slot - first[code]
        empty = np.flatnonzero(x < LOW)
        x[empty] = x[empty] << WORD | words[at : at + len(empty)]
        at += len(empty)
        state[: len(x)] = x
        codes[start : start + lanes] = code
    return codes


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_file(folder: str, ids: pa.Array, lengths: list[int], tokens: np.ndarray) -> str:
    """Write documents with the given numbers of tokens, laid end to end in ``tokens``; returns the new file's path."""
    symbols, freq = frequencies(tokens)
    path, out = create(folder, ".tok")
    blocks, offset = [], len(MAGIC)
    with out:
        out.write(MAGIC)
        for start in range(0, len(tokens), BLOCK_TOKENS):
            codes = np.searchsorted(symbols, tokens[start : start + BLOCK_TOKENS])
            data, lanes = encode_block(codes, freq)
            out.write(data)
            blocks.append({"offset": offset, "size": len(data), "tokens": len(codes), "lanes": lanes, "crc32": zlib.crc32(data)})
            offset += len(data)
        schema = pa.schema([(k, pa.int64()) for k in ("offset", "size", "tokens", "lanes", "crc32")])
        parts = [pa.table({"token": symbols, "frequency": freq}), pa.Table.from_pylist(blocks, schema), pa.table({"id": ids, "tokens": pa.array(lengths, pa.int64())})]
        streams = [zlib.compress(_stream(part)) for part in parts]
        directory = b"".join(struct.pack("<q", len(s)) + s for s in streams)
        out.write(directory + struct.pack("<q", len(directory)))
    return path


class TokenFile:
    """A token file opened for reading; ``block(k)`` decodes any block alone."""

    def __init__(self, path: str) -> None:
        self.source = open_file(path)
        size = self.source.size()
        if self.source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = struct.unpack("<q", self.source.read_at(8, size - 8))[0]
        directory, tables, at = self.source.read_at(length, size - 8 - length), [], 0
        while at < length:
            n = struct.unpack_from("<q", directory, at)[0]
            tables.append(pa.ipc.open_stream(zlib.decompress(directory[at + 8 : at + 8 + n])).read_all())
            at += 8 + n
        table, self.blocks, self.documents = tables
        self.symbols = table["token"].to_numpy()
        self.freq = table["frequency"].to_numpy()

    def block(self, k: int) -> np.ndarray:
        entry = {name: self.blocks[name][k].as_py() for name in self.blocks.column_names}
        data = self.source.read_at(entry["size"], entry["offset"])
        if zlib.crc32(data) != entry["crc32"]:
            raise ValueError(f"block {k} is damaged")
        return self.symbols[decode_block(data, entry["lanes"], entry["tokens"], self.freq)]

    def texts(self) -> Iterator[np.ndarray]:
        """The token ids of each document in order, decoding one block at a time."""
        ready, k = np.empty(0, self.symbols.dtype), 0
        for n in self.documents["tokens"].to_pylist():
            parts = [ready]
            while sum(map(len, parts)) < n:
                parts.append(self.block(k))
                k += 1
            ready = np.concatenate(parts) if len(parts) > 1 else ready
            yield ready[:n]
            ready = ready[n:]


class WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of each blank-separated word seen so far.

    That serves tokenizers that drop blanks, as none of their tokens spans one; with any other, texts are
    encoded whole.  Trial texts tell what else a tokenizer does: whether it puts A-Z into small letters,
    splits a sentence mark from the word before it, and keeps letters together, so that its model alone can
    encode them.  Texts with special tokens or combining marks, which case may change, keep their case.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        each = lambda *words: [i for word in words for i in self._ids(word)]
        self.by_word = each(" ab cd  ef\n\t1 gh ") == each("ab", "cd", "ef", "1", "gh")
        self.fold = each("ABC Q") == each("abc", "q")
        self.marks_apart = each("ab.", "c1, d") == each("ab", ".", "c1", ",", "d")
        letters = "".join(a + b for a in ascii_lowercase for b in ascii_lowercase)
        self.letters_together = each(letters) == self._letter_ids(letters)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        if self.marks_apart and word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            coded = self[word[:-1]] + self[word[-1:]]
        elif self.letters_together and word.isalpha() and word.islower():
            coded = array("I", self._letter_ids(word.decode())).tobytes()
        else:
            coded = array("I", self._ids(word.decode())).tobytes()
        self[word] = coded
        return coded

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if not self.by_word:
            return [array("I", self._ids((text or b"").decode())).tobytes() for text in texts]
        if len(self) > KNOWN_WORDS:
            lasting = dict(islice(self.items(), LASTING_WORDS))
            self.clear()
            self.update(lasting)
        return [b"".join(map(self.__getitem__, self._words(text or b""))) for text in texts]

    def _words(self, text: bytes) -> list[bytes]:
        keeps_case = not self.fold or b"<|" in text or b"\xcc" in text or b"\xcd" in text
        return (text if keeps_case else text.lower()).split()


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The words known so far to this Python worker, which serves many tasks."""
    return WordTokens(Tokenizer.from_str(tokenizer_json))


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and write them in ascending id order.

    Returns the list of files: path, part, place in the part, start (tokens before the file within
    its part) and tokens.  Null and empty texts hold the end id alone; null ids come first, and rows
    that share an id follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    folder = new_run_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = word_tokens(shared.value)
        part = TaskContext.get().partitionId()
        ids, coded, size, start, place = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(coded), "<u4")
            path = write_file(folder, pa.concat_arrays(ids), [len(c) // 4 for c in coded], tokens)
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "place": place, "start": start, "tokens": len(tokens)}])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                piece = batch.slice(first, 500)
                ids.append(piece.column("id"))
                texts = [c + end for c in known.encode(binary_values(piece, "text"))]
                coded += texts
                size += sum(map(len, texts)) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    ids, coded, start, size, place = [], [], start + size, 0, place + 1
        if coded:
            yield close()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return written(ordered.mapInArrow(write, "path string, part long, place long, start long, tokens long"), "token-file-list")


def read_tokens(files: DataFrame, id_type: T.DataType) -> DataFrame:
    """Read files back: id, start (tokens of all documents before it), n_tokens and the CRC-32 of the ids."""
    spark = files.sparkSession
    parts = sorted((r["part"], r["n"]) for r in files.groupBy("part").agg(F.sum("tokens").alias("n")).collect())
    before = dict(zip((p for p, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))
    shared = spark.sparkContext.broadcast(before)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                file, start, rows = TokenFile(entry["path"]), shared.value[entry["part"]] + entry["start"], []
                for tokens in file.texts():
                    rows.append((start, len(tokens), zlib.crc32(tokens.astype("<u4").tobytes())))
                    start += len(tokens)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([file.documents["id"].combine_chunks(), *columns], ["id", "start", "n_tokens", "ids_crc32"])

    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32"))])
    return files.repartition(max(1, files.count())).mapInArrow(decode, schema)


def tokenize_to_files(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the texts' token ids to files and return what the files hold: doc_id, start, n_tokens and ids_crc32.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        files = write_tokens(docs, source.read(), end_id)
    return read_tokens(files, docs.schema["doc_id"].dataType).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written to binary files and read back."""
    return tokenize_to_files(read(spark, tables_dir, "documents"))
