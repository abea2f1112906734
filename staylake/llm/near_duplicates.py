"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import write_table

from .arrow import batch_function, utf8
from .components import connected_components

# For each byte value, its eight bits spread over the eight bytes of a word.
SPREAD_BITS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
               .copy().view(np.uint64).ravel())
# Byte-wide counters overflow after this many additions.
COUNTER_ROWS = 255


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set."""
    missing = -len(hashes) % COUNTER_ROWS
    octets = np.concatenate([hashes, np.zeros(missing, np.uint64)]).view(np.uint8).reshape(-1, COUNTER_ROWS, 8)
    sums = SPREAD_BITS[octets].sum(axis=1, dtype=np.uint64)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def simhash(text: bytes | None, words: int = 3, block: int = 1 << 18) -> int:
    """Fingerprint of a UTF-8 text: bits set in over half of its shingle hashes.

    Hashes are counted in blocks, so a very long text needs little more memory
    than its words.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(tokens) - words + 1)
    digest, join = xxhash.xxh64_digest, b" ".join
    for start in range(0, total, block):
        part = tokens[start:min(start + block, total) + words - 1]
        shingles = zip(*(part[i:] for i in range(words))) if len(tokens) >= words else [part]
        hashes = b"".join([digest(join(s), 42) for s in shingles])
        counts += count_bits(np.frombuffer(hashes, ">u8").astype(np.uint64))
    bits = np.packbits(counts * 2 > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text, words: int = 3):
    """Column of 64-bit SimHash fingerprints (as signed longs)."""
    def start():
        return lambda texts: pa.array([simhash(t, words) for t in texts.to_pylist()], pa.int64())

    return batch_function(start, "long")(utf8(text))


def _flips(radius: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of every change of up to ``radius`` bits."""
    masks = [(sum(1 << b for b in bits), len(bits))
             for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [(m - (1 << 64) if m >> 63 else m, size) for m, size in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges joining distinct fingerprints ``max_bits`` or fewer bits apart.

    ``prints`` has ``fingerprint`` (distinct) and ``id``.  Returns ``a`` and
    ``b`` (ids): not every close pair, but enough edges to connect them all.

    The two index keys of a fingerprint are its 32-bit halves.  Each is looked
    up under every value in a small Hamming ball around it, with the other half
    as it stands, so two fingerprints meet under some key exactly when their
    complete distance is within reach.  Entries that meet are linked to the
    smallest id there after the complete distance is checked: a family of near
    copies costs a fixed number of keys for each member, never all its pairs.
    For an odd distance one side uses the larger ball and only entries of the
    smaller ball serve as centres.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4: key counts grow with its power")
    core = max_bits // 2
    flips = F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(size).alias("size"))
                      for mask, size in _flips((max_bits + 1) // 2)])
    keys = (prints.select("id", "fingerprint", F.explode(flips).alias("flip"))
            .select("id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("key"),
                    (F.col("flip.size") <= core).alias("core")))
    centre = F.min(F.when(F.col("core"), F.struct("id", "fingerprint"))).over(Window.partitionBy("key"))
    met = keys.select("id", "fingerprint", centre.alias("centre"))
    return (met.where(F.col("centre.id") != F.col("id"))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))) <= max_bits)
            .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct())


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Group of every distinct fingerprint of ``prints`` (``doc_id``, ``fingerprint``).

    Returns ``fingerprint``, ``component_id`` (smallest ``doc_id`` of the group,
    NULL if it has none) and ``leads``, true for one fingerprint of each group:
    one that the smallest ``doc_id`` has.  Fingerprints are linked, not ids, so
    different texts under one id stay apart.
    """
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    linked = connected_components(fingerprint_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"),
                                                    max_bits))
    grouped = write_table(distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
                          .select("fingerprint", "id", "component"), "fingerprint_groups")
    leaders = (grouped.where("component IS NOT NULL").groupBy("component")
               .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "fingerprint")).alias("leader")))
    alone = grouped.where("component IS NULL").select("fingerprint", F.col("id").alias("component_id"),
                                                      F.lit(True).alias("leads"))
    return alone.unionByName(grouped.join(leaders, "component").select(
        "fingerprint", F.col("leader.id").alias("component_id"),
        (F.col("leader.fingerprint") == F.col("fingerprint")).alias("leads")))


def _fingerprints(documents: DataFrame, words: int) -> DataFrame:
    return write_table(documents.select("doc_id", fingerprint("text", words).alias("fingerprint")), "fingerprints")


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest ``doc_id`` of the group.
    Other columns of ``documents`` are ignored.  NULL and blank texts have
    fingerprint zero and link like any other; rows with a NULL ``doc_id`` keep
    it and join the group of their text (NULL if the group has no id at all);
    repeated rows give repeated results; an empty table gives an empty result.
    """
    prints = _fingerprints(documents, words)
    return (prints.join(_groups(prints, max_bits), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each_group(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` without near copies: one row of each group stays.

    It is a row with the group's smallest ``doc_id``, or one without an id if
    the group has none.  Different texts under one id each stay.
    """
    leaders = (_groups(_fingerprints(documents, words), max_bits).where("leads")
               .select(F.struct(F.col("component_id").alias("doc_id"), "fingerprint").alias("key")))
    # One key column for both steps, so that texts are shuffled once; in a struct, NULL equals NULL.
    rows = documents.select(F.struct("doc_id", fingerprint("text", words).alias("fingerprint")).alias("key"),
                            F.struct("*").alias("row"))
    return rows.join(leaders, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
