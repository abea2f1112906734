"""Long passages that occur more than once anywhere in a set of texts, byte for byte.

A *window* is a string of ``length`` bytes inside a text.  A byte is repeated if
it lies in a window that also starts somewhere else.

Sorting the suffixes of all texts brings equal windows together, but there is one
suffix per byte.  So neighbouring windows are judged together: each window picks
the 8-byte string with the smallest hash near its start, and the windows with one
pick form a *stretch*.  Equal windows pick alike, so the suffix that starts at a
pick has an equal partner wherever one of its windows has one.

Suffixes are range-partitioned by sampled splitters, sorted within their bucket
and compared with their neighbours, also across buckets:

* equal neighbours with equal stretches: all their windows are repeated;
* neighbours that share only what every window of the stretch holds: undecided,
  so the stretch is cut into short ones and these into single windows, which
  are compared in the same way;
* anything else is unique.

Suffixes are ordered by digests of their leading bytes instead of the bytes, which
puts equal ones side by side just as well, and by their place, so copies of one
passage spread over many buckets however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import write_table

from .arrow import batch_function

# Windows per stretch, at most: first for whole texts, then for undecided stretches.
WIDE, NARROW = 200, 20
BLOCK = 1 << 20
BATCH_ROWS = 20_000
POSITION = np.uint64(0xFFFFFFFF)
PLACE = ["doc_id", "text_hash", "first"]


def mix(numbers: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers: equal ones stay equal, near ones part."""
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    numbers ^= numbers >> np.uint64(32)
    return numbers * np.uint64(0xD6E8FEB86659FD93)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x2545F4914F6CDD1B


def stretches(text: bytes, length: int, width: int, wanted: np.ndarray | None = None) -> Iterator[tuple]:
    """Cut the windows of ``text`` into stretches, one block of text after the other.

    Yields ``start`` and bytes of the block and, counted from there, ``windows``
    (only those ``wanted``, if given), where in them a stretch begins, and the pick
    of each stretch.  Every window looks at its first ``width`` 8-byte strings, so
    the ``length - width + 1`` bytes from the pick on lie in all windows of the stretch.
    """
    for start in range(0, len(text) - length + 1, BLOCK):
        part = text[start:start + BLOCK + length - 1]
        total = len(part) - length + 1
        windows = np.arange(total) if wanted is None else np.flatnonzero(wanted[start:start + total])
        if not len(windows):
            continue
        octets = np.frombuffer(part, np.uint8).astype(np.uint64)
        strings = np.zeros(total + width - 1, np.uint64)
        for k in range(8):
            strings |= octets[k:k + len(strings)] << np.uint64(8 * k)
        # The position in the low half finds the pick and settles ties.
        ranked = mix(strings) & ~POSITION | np.arange(len(strings), dtype=np.uint64)
        # Minimum of every ``width`` neighbours: of a row's end and the next one's start.
        rows = np.concatenate([ranked, np.full(-len(ranked) % width, ~np.uint64(0))]).reshape(-1, width)
        ends = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.minimum.accumulate(rows, axis=1).ravel()
        picks = (np.minimum(ends[:total], starts[width - 1:width - 1 + total]) & POSITION).astype(np.int64)[windows]
        begins = np.flatnonzero((np.diff(picks, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
        yield start, part, windows, begins, picks[begins]


def window_hashes(part: bytes, length: int) -> np.ndarray:
    """Hash of every window of ``part``, from running sums over its bytes."""
    codes = BYTE_CODES[np.frombuffer(part, np.uint8)]
    powers, inverse = (np.cumprod(np.full(len(part), base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    return ((sums[length:] - sums[:-length]) * inverse[:len(part) - length + 1]).view(np.int64)


def _digests(pieces: Iterator[bytes], seed: int = 0) -> np.ndarray:
    digest = xxhash.xxh3_64_digest
    return np.frombuffer(b"".join([digest(p, seed) for p in pieces]), ">i8").astype(np.int64)


def _suffixes(texts: DataFrame, length: int, width: int, split: bool) -> DataFrame:
    """One row per stretch: its place, digests of what its windows share and of all they cover.

    With a column ``ranges`` only those ranges of windows are read; ``split`` adds
    a hash of every single window, which together with ``lead`` identifies it.
    """
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long, first int, last int, " \
             "lead long, whole long" + ", windows array<long>" * split
    names = [column.split(" ")[0] for column in schema.split(", ")]
    shared = length - width + 1

    def of_text(body, ranges):
        wanted = None
        if ranges is not None:
            wanted = np.zeros(max(0, len(body) - length + 1), bool)
            for r in ranges:
                wanted[r["first"]:r["last"] + 1] = True
        for start, part, windows, begins, picks in stretches(body, length, width, wanted):
            first, last = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
            yield (first + start, last + start, _digests(part[p:p + shared] for p in picks.tolist()),
                   _digests((part[a:b + length] for a, b in zip(first.tolist(), last.tolist())), seed=1),
                   *([np.diff(begins, append=len(windows)), window_hashes(part, length)[windows]] if split else []))

    def cut(batches):
        for batch in batches:
            bodies = batch.column("body")
            ranges = batch.column("ranges").to_pylist() if "ranges" in batch.schema.names else None
            found, rows = [], []

            def flush():
                columns = [np.concatenate(c) for c in zip(*found)]
                arrays = [batch.column(c).take(pa.array(np.concatenate(rows))) for c in names[:2]]
                arrays += [pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
                if split:
                    arrays.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(columns[4])]), pa.int32()), pa.array(columns[5])))
                found.clear(), rows.clear()
                return pa.RecordBatch.from_arrays(arrays, names)

            for row in range(batch.num_rows):
                for part in of_text(bodies[row].as_py(), ranges and ranges[row]):
                    found.append(part)
                    rows.append(np.full(len(part[0]), row))
                    if sum(map(len, rows)) > BATCH_ROWS:
                        yield flush()
            if found:
                yield flush()

    return texts.mapInArrow(cut, schema)


def compare_neighbours(suffixes: DataFrame, name: str) -> DataFrame:
    """Sort ``suffixes`` and keep those with a match beside them, as a written table.

    ``repeated``: a neighbour has the same ``lead`` and ``whole``.  ``undecided``:
    one has the same ``lead`` but another ``whole``; a stretch that is repeated may
    also be undecided, as others may share some of its windows.
    """
    order = ["lead", "whole", *PLACE]
    schema = suffixes.schema.simpleString()[len("struct<"):-1] + ",repeated:boolean,undecided:boolean,edge:boolean"

    def marked(rows, marks):
        for column, values in zip(("repeated", "undecided", "edge"), marks):
            rows = rows.append_column(column, pa.array(values))
        return rows.filter(pa.array(marks.any(axis=0))).to_batches()

    def compare(batches):
        # The last row waits for its next neighbour.
        held, marks_held = [], [False, False, True]
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            if not rows.num_rows:
                continue
            lead, whole = rows["lead"].to_numpy(), rows["whole"].to_numpy()
            alike = lead[1:] == lead[:-1]
            equal = alike & (whole[1:] == whole[:-1])
            marks = np.zeros((3, len(lead)), bool)
            marks[:, 0] = marks_held
            for mark, found in ((0, equal), (1, alike & ~equal)):
                marks[mark, 1:] |= found
                marks[mark, :-1] |= found
            yield from marked(rows.slice(0, len(lead) - 1), marks[:, :-1])
            held, marks_held = rows.slice(len(lead) - 1).to_batches(), marks[:, -1]
        if held:
            yield from marked(pa.Table.from_batches(held), np.array([[marks_held[0]], [marks_held[1]], [True]]))

    found = write_table(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema), name)
    # The first and last row of each bucket have neighbours in other buckets.  One
    # task compares them, as there are at most two for every bucket.
    along = Window.orderBy(*order)
    beside = [F.lag(F.struct("lead", "whole"), step).over(along) for step in (1, -1)]
    alike = [F.coalesce(b["lead"] == F.col("lead"), F.lit(False)) for b in beside]
    equal = [a & F.coalesce(b["whole"] == F.col("whole"), F.lit(False)) for a, b in zip(alike, beside)]
    edges = found.where("edge").select(
        *suffixes.columns, (F.col("repeated") | equal[0] | equal[1]).alias("repeated"),
        (F.col("undecided") | (alike[0] & ~equal[0]) | (alike[1] & ~equal[1])).alias("undecided"))
    return found.where("NOT edge").drop("edge").unionByName(edges)


def _ranges(suffixes: DataFrame) -> DataFrame:
    return (suffixes.groupBy(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"))
            .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    same = (F.col("text_hash") == F.col("its_hash")) & F.col("doc_id").eqNullSafe(F.col("its_id"))
    return texts.join(ranges, same, how).drop("its_id", "its_hash")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``first`` and ``last`` of all windows that also start elsewhere.

    ``texts`` has ``doc_id``, ``text_hash`` and the bytes in ``body``.
    """
    wide = compare_neighbours(write_table(_suffixes(texts, length, WIDE, split=False), "passage_suffixes"),
                              "wide_stretches")
    open_texts = _with_ranges(texts, _ranges(wide.where("undecided")), "inner")
    narrow = compare_neighbours(_suffixes(open_texts, length, NARROW, split=True), "narrow_stretches")
    single = narrow.where("undecided").select("doc_id", "text_hash", "first", F.col("lead").alias("whole"),
                                              F.posexplode("windows").alias("at", "lead"))
    single = single.withColumn("first", F.col("first") + F.col("at")).withColumn("last", F.col("first")).drop("at")
    found = [level.where("repeated").select(*PLACE, "last")
             for level in (wide, narrow, compare_neighbours(single, "single_windows"))]
    return found[0].unionByName(found[1]).unionByName(found[2])


def cut_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Take every repeated byte out of all texts.

    Returns one row per row of ``documents``: ``doc_id``, ``n_bytes`` of the UTF-8
    text, ``spans`` (maximal removed runs of bytes, end exclusive) and ``kept``,
    the other bytes joined.  All copies of a passage go, the first one too.

    NULL texts count as empty.  Repeated rows are copies of each other, also
    under one id or none.  Other columns are ignored; an empty table gives an
    empty result.
    """
    def start():
        def cut(body, ranges):
            spans = []
            for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], last + length)
                else:
                    spans.append({"start": first, "end": last + length})
            edges = [0, *[e for s in spans for e in (s["start"], s["end"])], len(body)]
            return {"spans": spans, "kept": b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))}

        kind = pa.struct([("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                          ("kept", pa.binary())])
        return lambda bodies, ranges: pa.array(
            [cut(b, r) for b, r in zip(bodies.to_pylist(), ranges.to_pylist())], kind)

    body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = documents.select("doc_id", body.alias("body")).withColumn("text_hash", F.xxhash64("body"))
    marked = _with_ranges(texts, _ranges(repeated_windows(texts, length)), "left")
    cut = batch_function(start, "struct<spans:array<struct<start:int,end:int>>,kept:binary>", columns=2)
    return (marked.select("doc_id", F.octet_length("body").alias("n_bytes"), cut("body", "ranges").alias("cut"))
            .select("doc_id", "n_bytes", "cut.spans", "cut.kept"))
