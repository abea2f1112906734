"""Token ids of a corpus in compact binary files that find any document.

One file holds the ids of a run of documents, one after the other, and two
Elias-Fano lists: where each document ends and what its id is.  A list of n
rising numbers below u takes about 2 + log2(u / n) bits for each number, and
any of them can be read without unpacking the rest.

File layout, all numbers little-endian:

    ids         end offsets       document ids      trailer
    width * n   Elias-Fano list   Elias-Fano list   8 unsigned 64-bit integers

The trailer holds the number of documents, of documents without an id, of
tokens, the bytes of one id, the two lists' bytes, the smallest document id
(signed) and ``MAGIC``.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import new_table_path, write_table

from .arrow import utf8
from .tokens import shared_encoder

MAGIC = int.from_bytes(b"TOKENEF1", "little")
TRAILER = "<QQQQQQqQ"
SAMPLE = 512
POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class EliasFano:
    """A rising list of non-negative integers in near-minimal space.

    The low bits of each number are stored as they are.  The high parts are
    stored in unary: number i with high part h sets bit h + i.  ``select`` finds
    the i-th set bit from a small sample of bit positions.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        ones = np.cumsum(POPCOUNT[high], dtype=np.int64)
        # Byte that holds every SAMPLE-th set bit, and the set bits before it.
        self.at = np.searchsorted(ones, np.arange(0, size, SAMPLE), side="right")
        self.before = np.where(self.at > 0, ones[self.at - 1], 0) if size else self.at

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        bits = np.zeros((top >> low_bits) + n + 1 if n else 0, np.uint8)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def to_bytes(self) -> bytes:
        return struct.pack("<QQQ", self.size, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, low_bits, low = struct.unpack_from("<QQQ", data)
        body = np.frombuffer(data, np.uint8, offset=24)
        return cls(size, low_bits, body[:low], body[low:])

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of numbers ``first`` to ``last`` (exclusive)."""
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(last - first, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, index: int) -> int:
        """Number ``index`` of the list."""
        return int(self.slice(index, index + 1)[0])

    def slice(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last`` (exclusive)."""
        if first >= last:
            return np.zeros(0, np.uint64)
        byte, seen = int(self.at[first // SAMPLE]), int(self.before[first // SAMPLE])
        found, need = [], last - seen
        while need > 0:
            bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + SAMPLE], bitorder="little"))
            found.append(bits + byte * 8)
            need, byte = need - len(bits), byte + SAMPLE
        ones = np.concatenate(found)[first - seen:last - seen]
        high = (ones - np.arange(first, last)).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(first, last)


def write_token_file(path: str, documents, width: int) -> tuple[int, int]:
    """Write (document id, 32-bit ids) rows in rising id order; return the numbers of documents and tokens.

    Ids are written as they come; only the document ends are kept in memory.
    Rows without a document id come first.
    """
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    docs, ends, without_id, total = [], [], 0, 0
    with store.open_output_stream(name) as file:
        for doc, ids in documents:
            file.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
            total += len(ids) // 4
            ends.append(total)
            if doc is None:
                without_id += 1
            else:
                docs.append(doc)
        smallest = docs[0] if docs else 0
        lists = [EliasFano.encode(np.array(ends, np.uint64)).to_bytes(),
                 EliasFano.encode(np.array([d - smallest for d in docs], np.uint64)).to_bytes()]
        for part in lists:
            file.write(part)
        file.write(struct.pack(TRAILER, len(ends), without_id, total, width, *map(len, lists), smallest, MAGIC))
    return len(ends), total


class TokenFile:
    """Reads documents of one file by their position."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        trailer = self.file.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER))
        self.documents, self.without_id, self.tokens, self.width, ends, docs, self.smallest, magic = \
            struct.unpack(TRAILER, trailer)
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        at = self.tokens * self.width
        self.ends = EliasFano.from_bytes(self.file.read_at(ends, at))
        self.docs = EliasFano.from_bytes(self.file.read_at(docs, at + ends))

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """Ids of the documents at positions ``first`` to ``last`` (exclusive)."""
        known = self.docs.slice(max(0, first - self.without_id), max(0, last - self.without_id))
        return [None] * (last - first - len(known)) + [self.smallest + int(d) for d in known]

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last`` (exclusive) start, and where the last one ends."""
        ends = self.ends.slice(max(0, first - 1), last).astype(np.int64)
        return ends if first else np.concatenate([[0], ends])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Token ids ``start`` to ``end`` (exclusive) of the file."""
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_token_files(documents: DataFrame, vocabulary: bytes, end_id: int = 2) -> DataFrame:
    """Write the token ids of ``documents`` in rising ``doc_id`` order; return the list of files.

    The list has ``shard`` (order of the files), ``path``, ``documents``,
    ``tokens`` and ``start``, the number of tokens in earlier files.  Files go
    to a new folder below the shared checkpoint folder.  Every attempt of a task
    writes under a name of its own and only finished attempts are listed, so a
    lost executor leaves no half-written file in the list.
    """
    folder = new_table_path(documents.sparkSession, "token_files")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")

    def run(batches):
        encoder = shared_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tok"
        rows = ((doc.as_py(), encoder.encode(text.as_py()) + end)
                for batch in batches for doc, text in zip(batch.column(0), batch.column(1)))
        first = next(rows, None)
        if first is not None:
            written, tokens = write_token_file(path, (r for part in ([first], rows) for r in part), width)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "path": path, "documents": written, "tokens": tokens}])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    files = write_table(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                        .mapInArrow(run, "shard long, path string, documents long, tokens long"), "token_file_list")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, documents_at_once: int = 200) -> DataFrame:
    """Every document in ``files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum covers
    its ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(row["path"])
            for first in range(0, file.documents, documents_at_once):
                last = min(first + documents_at_once, file.documents)
                bounds = file.bounds(first, last)
                ids = file.ids(bounds[0], bounds[-1])
                inside = bounds - bounds[0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids(first, last), pa.int64()), pa.array(bounds[:-1] + row["start"]),
                    pa.array(np.diff(bounds)),
                    pa.array([crc32(ids[a:b].tobytes()) for a, b in zip(inside, inside[1:])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A stated number keeps adaptive execution from merging the short list into one task that reads every file.
    tasks = max(1, files.count())
    return (files.select("path", "start", "shard").repartitionByRange(tasks, "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_to_files(documents: DataFrame, vocabulary: bytes, end_id: int = 2) -> DataFrame:
    """Write ``documents`` as token files and read every document back from them.

    NULL and empty texts are the end id alone.  Rows with a NULL ``doc_id`` come
    before all others; rows that repeat an id follow each other by text.  Other
    columns are ignored; an empty table gives an empty result and no file.
    """
    return read_token_files(write_token_files(documents, vocabulary, end_id))
