"""Pack token sequences into training windows with next to no padding."""

from __future__ import annotations

from collections import deque
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .arrow import utf8
from .tokens import shared_encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def filling_combinations(window: int, step: int) -> np.ndarray:
    """Pairs and triples of lengths that fill ``window`` exactly.

    All pairs are listed.  Triples are listed for multiples of ``step`` in
    their first two lengths, which keeps their number near that of the pairs.
    Absent lengths are 0.
    """
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = [(a, b, window - a - b) for a in range(step, window // 3 + 1, step)
               for b in range(a, (window - a) // 2 + 1, step)]
    return np.array([(window, 0, 0), *pairs, *triples], np.int64)


def solve_repeats(histogram: np.ndarray, combinations: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination: non-negative least squares.

    Minimises the squared difference between the lengths that the repeats use
    up and ``histogram`` (documents per length, index 0 unused) by accelerated
    projected gradient steps.  Columns hold at most three lengths, so a step
    costs a few additions per combination.
    """
    size = len(histogram)

    def used(x):
        total = np.bincount(combinations.ravel(), np.repeat(x, combinations.shape[1]), size)
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    # The largest row sum times the largest column sum bounds the curvature.
    uses = np.bincount(combinations.ravel(), minlength=size)
    step = 1 / (combinations.shape[1] * max(1, uses[1:].max()))
    x = ahead = np.zeros(len(combinations))
    t = 1.0
    for _ in range(rounds):
        slope = used(ahead) - target
        slope[0] = 0
        following = np.maximum(0, ahead - step * slope[combinations].sum(axis=1))
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = following + (t - 1) / t_next * (following - x)
        x, t = following, t_next
    return x


def plan_sequences(lengths: np.ndarray, window: int, combinations: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Group rows (by index into ``lengths``) that fill a window exactly.

    Uses each combination as often as the rounded least-squares solution says
    and the remaining rows allow, largest share first, then returns the groups
    and the rows that are left, longest first.
    """
    waiting = [deque() for _ in range(window + 1)]
    for row, length in enumerate(lengths):
        waiting[length].append(row)
    repeats = solve_repeats(np.bincount(lengths, minlength=window + 1), combinations)
    groups = []
    for which in np.argsort(-repeats, kind="stable"):
        wanted = round(float(repeats[which]))
        if not wanted:
            break
        parts = [int(p) for p in combinations[which] if p]
        for _ in range(wanted):
            if any(len(waiting[p]) < parts.count(p) for p in parts):
                break
            groups.append([waiting[p].popleft() for p in parts])
    return groups, [row for length in range(window, 0, -1) for row in waiting[length]]


class Packer:
    """Packs a stream of token arrays block by block within one task."""

    def __init__(self, window: int, first_sequence: int, step: int = 32):
        self.window = window
        self.combinations = filling_combinations(window, step)
        self.sequences = count(first_sequence)
        self.open_sequence, self.filled = None, 0
        self.out: list[tuple] = []

    def _place(self, doc, start, ids, total, sequence, offset):
        self.out.append((doc, start, len(ids) // 4, crc32(ids), total, sequence, offset))

    def add(self, block: list[tuple[int | None, bytes]]) -> None:
        """Pack ``block``, rows of (document id, ids as 32-bit integers).

        Windows that a document fills alone are cut off first.  What remains is
        combined by ``plan_sequences``; rows it leaves over fill one window
        after the other and are cut where a window ends.
        """
        size, rest = 4 * self.window, []
        for doc, ids in block:
            total, whole = len(ids) // 4, len(ids) // size * size
            for at in range(0, whole, size):
                self._place(doc, at // 4, ids[at:at + size], total, next(self.sequences), 0)
            if whole < len(ids):
                rest.append((doc, whole // 4, ids[whole:], total))
        if not rest:
            return
        lengths = np.array([len(r[2]) // 4 for r in rest], np.int64)
        groups, left = plan_sequences(lengths, self.window, self.combinations)
        for group in groups:
            sequence, offset = next(self.sequences), 0
            for row in group:
                self._place(*rest[row], sequence, offset)
                offset += int(lengths[row])
        for row in left:
            doc, start, ids, total = rest[row]
            while ids:
                if self.open_sequence is None:
                    self.open_sequence, self.filled = next(self.sequences), 0
                part = ids[:4 * (self.window - self.filled)]
                self._place(doc, start, part, total, self.open_sequence, self.filled)
                start, ids, self.filled = start + len(part) // 4, ids[len(part):], self.filled + len(part) // 4
                if self.filled == self.window:
                    self.open_sequence = None

    def take(self) -> pa.RecordBatch:
        rows, self.out = self.out, []
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(documents: DataFrame, vocabulary: bytes, end_id: int = 1, window: int = 2048,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """Place every token of ``documents`` in sequences of at most ``window`` tokens.

    A document's ids are those of its text, then ``end_id``.  Returns one row
    per piece of a document: ``doc_id``, ``start`` and ``length`` within the
    document, ``ids_crc32`` of the piece, ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence.  Sequences have no gaps; each task leaves at
    most one that is not full.

    Each task packs what it reads, in blocks of about ``block_tokens``, so
    nothing is shuffled and memory does not grow with the table.  A NULL or
    empty text is the end id alone; rows with a NULL ``doc_id`` are packed under
    that NULL; a repeated row is packed again; other columns are ignored; an
    empty table gives no pieces.
    """
    def run(batches):
        encoder = shared_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        block, tokens = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.append((doc, encoder.encode(text.as_py()) + end))
                tokens += len(block[-1][1]) // 4
                if tokens >= block_tokens:
                    packer.add(block)
                    block, tokens = [], 0
                    yield packer.take()
        packer.add(block)
        yield packer.take()

    return documents.select("doc_id", utf8("text").alias("text")).mapInArrow(run, PIECES)
