"""Word-pair language model with modified Kneser-Ney smoothing, spread over the cluster.

As in Kneser-Ney smoothing, a pair of words counts by the different words it
follows, not by how often it occurs: a passage copied a thousand times is no
evidence that its words belong together.  The words before are told apart by one
of ``CLASSES`` classes.  The probability of a pair is its discounted count plus
the mass the discounts free, times the probability of its spelling, which a
character model gives; so any word can be scored.

The model grows with the corpus.  Pairs are dealt to buckets by their hash; each
bucket keeps sorted arrays of hashes and counts in one row, and has its own
discounts.  A pair that follows one word only is as good as new wherever it is judged,
so such pairs are counted but not listed.  Texts are looked up in blocks: a row holds the
pairs of one block that fall in one bucket, each once, so no row grows with the corpus.  Buckets that hold very
frequent pairs are asked far more often than others; copies of them share the work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import write_table

from .arrow import utf8
from .character_model import CharacterModel

CLASSES = 32
BLOCK_BYTES, BUCKET_BYTES = 1 << 23, 1 << 24
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = pa.list_(pa.binary())


def _pack(values: np.ndarray) -> list[bytes]:
    """The first bytes of all values, then the second ones and so on, each compressed by itself."""
    return [zstandard.compress(part.tobytes(), 1) for part in values.view(np.uint8).reshape(-1, values.itemsize).T]


def _unpack(data: list[bytes], kind) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(part), np.uint8) for part in data]
    return np.stack(parts, axis=1).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> list[bytes]:
    """Sorted 32-bit keys as gaps, whose upper bytes are mostly zero."""
    return _pack(np.diff(keys, prepend=np.uint32(0)))


def _unpack_sorted(data: list[bytes]) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint32), dtype=np.uint32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into blocks of about ``BLOCK_BYTES`` of their first column; a text is never split."""
    waiting, size = [], 0
    for batch in batches:
        start = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_pylist()):
            size += length
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches([*waiting, batch.slice(start, i + 1 - start)])
                waiting, size, start = [], 0, i + 1
        waiting.append(batch.slice(start))
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def _row(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


class _Pairs:
    """The word pairs of a block of texts, in the order of their bucket and key."""

    def __init__(self, texts: list[bytes | None], buckets: int):
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        start = numbers[b""]  # stands before the first word of every text
        parts, sizes = [], []
        for text in texts:
            words = (text or b"").split()
            parts += [np.array([start], np.int64), np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]
            sizes.append(len(words))
        ids = np.concatenate(parts)
        self.words = list(numbers)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        at = np.flatnonzero(ids)
        left, right = ids[at - 1], ids[at]
        before = np.where(left == start, start, ids[at - 2])
        mixed = (hashes[left] * MIX) ^ hashes[right]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
        bucket = (mixed >> np.uint64(32)) % np.uint64(buckets)
        mixed = (bucket << np.uint64(32)) | ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(0xFFFFFFFF))
        order = np.argsort(mixed, kind="stable")
        mixed = mixed[order]
        self.keys = mixed.astype(np.uint32)
        self.left, self.right = left[order], right[order]
        self.text = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)[order]
        self.seen_after = np.uint32(1) << (hashes[before] % np.uint64(CLASSES)).astype(np.uint32)[order]
        found, starts = np.unique(mixed >> np.uint64(32), return_index=True)
        self.slices = [(int(b), slice(s, e)) for b, s, e in zip(found, starts, [*starts[1:], len(mixed)])]


def _merge(keys: np.ndarray, seen_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted ``keys`` once, with all classes it was seen after."""
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.bitwise_or.reduceat(seen_after, starts)


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """The model: a row for each bucket, with sorted ``keys`` and their ``counts``, packed.

    Pairs with a count of one are not among the keys; ``single`` is their number.  ``asked`` tells
    how many words of all texts need the bucket.
    """
    def count(batches):
        for block in _blocks(batches):
            pairs = _Pairs(block["text"].to_pylist(), buckets)
            for bucket, s in pairs.slices:
                keys, seen_after = _merge(pairs.keys[s], pairs.seen_after[s])
                yield _row(counted, bucket, _pack_sorted(keys), _pack(seen_after), s.stop - s.start)

    def merge(table):
        keys = np.concatenate([_unpack_sorted(k.as_py()) for k in table["keys"]])
        seen_after = np.concatenate([_unpack(m.as_py(), np.uint32) for m in table["seen_after"]])
        order = np.argsort(keys)
        keys, seen_after = _merge(keys[order], seen_after[order])
        counts = np.bitwise_count(seen_after)
        listed = counts > 1
        return pa.Table.from_batches([_row(kept, table["bucket"][0].as_py(), _pack_sorted(keys[listed]), _pack(counts[listed]),
                                           np.count_nonzero(~listed), pc.sum(table["asked"]).as_py())])

    counted = pa.schema({"bucket": pa.int32(), "keys": PACKED, "seen_after": PACKED, "asked": pa.int64()})
    kept = pa.schema({"bucket": pa.int32(), "keys": PACKED, "counts": PACKED, "single": pa.int64(), "asked": pa.int64()})
    return (texts.select(utf8("text").alias("text"))
            .mapInArrow(count, "bucket int, keys array<binary>, seen_after array<binary>, asked long")
            .groupBy("bucket").applyInArrow(merge, "bucket int, keys array<binary>, counts array<binary>, single long, asked long"))


class Bucket:
    """Log probabilities of the pairs of one bucket."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, single: int, buckets: int):
        n = np.bincount(counts, minlength=CLASSES + 1).astype(float)
        n[1] = single
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
        discount = np.zeros(CLASSES + 1)
        for k in (1, 2, 3):
            discount[k:] = np.clip(k - (k + 1) * y * n[k + 1] / n[k], 0.1, k - 0.1) if n[k] else 0.5
        total = float((n * np.arange(CLASSES + 1)).sum())
        # The last entry answers for keys beyond all others.
        self.keys, self.counts = np.append(keys, np.uint32(0)), np.append(counts, np.uint8(1))
        self.share = np.maximum(np.arange(CLASSES + 1) - discount, 0) / (total * buckets)
        self.free = float((n * discount).sum()) / total

    def losses(self, keys: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Negative log probability of pairs of the corpus, each judged by its other occurrences.

        One count is left out, so a pair found in one place only is as good as new.
        """
        at = np.searchsorted(self.keys[:-1], keys)
        others = np.where(self.keys[at] == keys, self.counts[at], 1) - 1
        with np.errstate(divide="ignore"):
            return -np.logaddexp(np.log(self.share[others]), np.log(self.free) - spelling)


def _copies(model: DataFrame, share: int = 1000) -> dict[int, int]:
    """How many copies of a bucket answer for it, where one would do over 1 / ``share`` of all work.

    At most ``share`` buckets can have such a part of the work, however large the corpus.
    """
    total = model.agg(F.sum("asked").alias("asked"), F.count("*").alias("buckets")).first()
    most = max((total.asked or 0) / share, 2 * (total.asked or 0) / max(total.buckets, 1))
    return {r.bucket: int(-(-r.asked // most)) for r in model.where(F.col("asked") > most).select("bucket", "asked").collect()}


def pair_losses(documents: DataFrame, spelling: CharacterModel, size: int,
                measure: Callable[[bytes | None], tuple], measures: list[str]) -> DataFrame:
    """Total negative log probability (``loss``) of the word pairs of every row's ``text``.

    ``size`` is that of all texts in bytes.  ``measure`` gives the numbers called
    ``measures`` for a text, which are returned with the other columns of
    ``documents``.  Blocks are numbered by partition, so ``documents`` should be a
    table that reads the same again when a task is repeated.
    """
    buckets = max(1, -(-size // BUCKET_BYTES))
    model = write_table(count_pairs(documents, buckets), "word_pairs")
    copies = _copies(model)
    others = [c for c in documents.columns if c != "text"]
    told = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in others) + "".join(
        f", {m} long" for m in measures)
    asks = pa.schema({"bucket": pa.int32(), "copy": pa.int32(), "block": pa.int64(), "row": pa.int64(), "keys": PACKED,
                      "values": PACKED, "times": PACKED, "texts": PACKED})
    sums = pa.schema({"block": pa.int64(), "row": pa.int64(), "texts": PACKED, "losses": PACKED})

    def ask(batches):
        """For each block a row per bucket with the pairs to look up, and a row per text with what is known of it."""
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(_blocks(batches), first):
            texts = block["text"].to_pylist()
            pairs = _Pairs(texts, buckets)
            spelled = spelling.spell(pairs.words)
            spelled = np.minimum(np.rint(spelled[pairs.left] + spelled[pairs.right]), 65535).astype(np.uint16)
            found = list(zip(*map(measure, texts)))
            columns = {"bucket": pa.array([-1 - number % 1_000_003] * len(texts), pa.int32()),
                       "block": pa.array([number] * len(texts)), "row": pa.array(range(len(texts)), pa.int64()),
                       **{c: block[c].combine_chunks() for c in others},
                       **{m: pa.array(f, pa.int64()) for m, f in zip(measures, found)}}
            names = [*asks.names, *others, *measures]
            kinds = {**dict(zip(asks.names, asks.types)), **{c: columns[c].type for c in [*others, *measures]}}
            yield pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(len(texts), kinds[n])) for n in names], names)
            for bucket, s in pairs.slices:
                keys, values = pairs.keys[s], spelled[s]
                starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) | np.diff(values, prepend=values[:1]))
                times = np.diff(starts, append=len(keys)).astype(np.uint32)
                asked = _row(asks, bucket, number % copies.get(bucket, 1), number, None, _pack_sorted(keys[starts]),
                             _pack(values[starts]), _pack(times), _pack(pairs.text[s]))
                yield pa.RecordBatch.from_arrays(
                    [*asked.columns, *(pa.nulls(1, kinds[c]) for c in [*others, *measures])], names)

    def answer(batches):
        """Losses of the texts of each block within each bucket; a bucket's model comes before what is asked of it."""
        bucket = None
        for batch in batches:
            known = batch.filter(pc.less(batch["bucket"], 0))
            kept = [known[c] for c in [*others, *measures]]
            names = [*sums.names, *others, *measures]
            yield pa.RecordBatch.from_arrays(
                [known["block"], known["row"], pa.nulls(len(known), PACKED), pa.nulls(len(known), PACKED), *kept], names)
            for r in batch.select(asks.names).filter(pc.greater_equal(batch["bucket"], 0)).to_pylist():
                keys = _unpack_sorted(r["keys"])
                if r["texts"] is None:
                    bucket = Bucket(keys, _unpack(r["values"], np.uint8), r["row"], buckets)
                    continue
                losses = np.repeat(bucket.losses(keys, _unpack(r["values"], np.uint16).astype(float)),
                                   _unpack(r["times"], np.uint32))
                texts, which = np.unique(_unpack(r["texts"], np.uint32), return_inverse=True)
                found = _row(sums, r["block"], None, _pack(texts), _pack(np.bincount(which, losses).astype(np.float32)))
                yield pa.RecordBatch.from_arrays([*found.columns, *(pa.nulls(1, k.type) for k in kept)], names)

    def add_up(block):
        """Every text of a block with the sum of its losses."""
        known = block.filter(pc.is_valid(block["row"]))
        total = np.zeros(len(known))
        for r in block.filter(pc.is_null(block["row"])).select(["texts", "losses"]).to_pylist():
            total[_unpack(r["texts"], np.uint32)] += _unpack(r["losses"], np.float32)
        return pa.table([pa.array(total[known["row"].to_numpy()]), *(known[c] for c in [*others, *measures])],
                        ["loss", *others, *measures])

    asked = documents.select(utf8("text").alias("text"), *others).mapInArrow(
        ask, "bucket int, copy int, block long, row long, keys array<binary>, values array<binary>, times array<binary>, "
             "texts array<binary>" + told)
    number = F.lit(1)
    for bucket, n in copies.items():
        number = F.when(F.col("bucket") == bucket, n).otherwise(number)
    models = model.select("bucket", F.explode(F.sequence(F.lit(0), number - 1)).alias("copy"), F.lit(-1).cast("long").alias("block"),
                          F.col("single").alias("row"), "keys", F.col("counts").alias("values"))
    return (asked.unionByName(models, allowMissingColumns=True)
            .repartition("bucket", "copy").sortWithinPartitions("bucket", "copy", "block")
            .mapInArrow(answer, "block long, row long, texts array<binary>, losses array<binary>" + told)
            .groupBy("block").applyInArrow(add_up, "loss double" + told))
