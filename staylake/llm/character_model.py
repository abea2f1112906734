"""Character n-gram language model with modified Kneser-Ney smoothing.

Texts are read as symbols of an alphabet of 32: letters regardless of case and
accent marks, white space, digits and a few classes of signs.  The alphabet
bounds the model: however large the corpus, there are at most 32 ** 4 n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import utf8

BITS, ORDER = 5, 4
SYMBOLS = 1 << BITS
SLICE = 1 << 20


def _alphabet() -> np.ndarray:
    """Symbol of each byte: blank 0, letters 1-26, then digits, marks, signs, end marks and lead bytes.

    The second byte of an accented letter counts as a letter after its lead byte.
    """
    table = np.zeros(256, np.uint32)
    table[33:127] = 29
    for first in (ord("a"), ord("A")):
        table[first:first + 26] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = 27
    table[list(b",;:'\"-()")] = 28
    table[list(b".!?")] = 30
    table[128:192] = np.arange(64) % 26 + 1
    table[192:] = 31
    return table


ALPHABET = _alphabet()


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Codes of all n-grams that end in ``text``, a slice at a time; blanks come before it."""
    for at in range(0, len(text), SLICE):
        before = text[max(0, at - ORDER + 1):at].rjust(ORDER - 1)
        symbols = ALPHABET[np.frombuffer(before + text[at:at + SLICE], np.uint8)]
        size = len(symbols) - ORDER + 1
        codes = np.zeros(size, np.uint32)
        for i in range(ORDER):
            codes = (codes << BITS) | symbols[i:i + size]
        yield codes


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each n-gram occurs in all of ``texts`` (column ``text``).

    Each task adds up what it reads and sends one row per n-gram it saw; Spark
    sums them.  What reaches the driver is bounded by the alphabet.
    """
    def run(batches):
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for text in batch.column(0):
                text = text.as_py() or b""
                waiting.append(text)
                size += len(text)
                if size >= SLICE:
                    waiting, size = _add(total, waiting), 0
            _add(total, waiting)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["ngram", "n"])

    def _add(total, waiting):
        for codes in ngrams((b" " * (ORDER - 1)).join(waiting)):
            total += np.bincount(codes, minlength=len(total))
        return []

    rows = (texts.select(utf8("text").alias("text")).mapInArrow(run, "ngram int, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n"))).toArrow()
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    counts[rows["ngram"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [np.count_nonzero(counts == k) for k in range(5)]
    y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
    return np.array([0.0] + [np.clip(k - (k + 1) * y * n[k + 1] / n[k], 0, k) if n[k] else 0.5 for k in (1, 2, 3)])


class CharacterModel:
    """Negative log probability of every n-gram, by its code.

    An unseen n-gram takes its context's share for new symbols times the
    probability of the n-gram one symbol shorter.
    """

    def __init__(self, counts: np.ndarray):
        shorter = np.full(1, 1 / SYMBOLS)
        tables = [counts]  # below the full length: in how many contexts an n-gram occurs, not how often
        for _ in range(ORDER - 1):
            tables.append(np.count_nonzero(tables[-1].reshape(SYMBOLS, -1), axis=0))
        for table in reversed(tables):
            contexts = table.reshape(-1, SYMBOLS)
            discount = _discounts(table)[np.minimum(contexts, 3)]
            total = contexts.sum(axis=1)
            fresh = np.where(total > 0, discount.sum(axis=1) / np.maximum(total, 1), 1.0)
            below = shorter if len(contexts) == 1 else np.tile(shorter.reshape(-1, SYMBOLS), (SYMBOLS, 1))
            seen = np.maximum(contexts - discount, 0) / np.maximum(total, 1)[:, None]
            shorter = (seen + fresh[:, None] * below).ravel()
        self.losses = -np.log(shorter).astype(np.float32)

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Negative log probability of spelling each word and ending it there; 0 for an empty one."""
        gap = b" " * (ORDER - 1)
        losses = np.concatenate([self.losses[codes] for codes in ngrams(gap.join(words) + gap)])
        sums = np.concatenate([[0.0], np.cumsum(losses, dtype=float)])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        return np.where(sizes > 0, sums[starts + sizes + 1] - sums[starts], 0.0)
