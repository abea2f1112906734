"""Exact nearest vectors by inner product, with the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import write_table

from .arrow import batch_function


class SortedLists:
    """A block of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Rows in rising id order, so that equal scores settle by position.
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, k: int, own: int | None = None, step: int = 64) -> tuple:
        """Positions and scores of the ``k`` best rows for ``query``, best first.

        Reads every list from its best end (the largest values where the query
        is positive, the smallest where it is negative), ``step`` entries at a
        time, and scores each row when it first appears.  No row that has not
        appeared can score more than the values just read would together, so
        reading stops when that bound is below the ``k``-th score.  ``own`` is
        the query's own id, which is no candidate.
        """
        size = len(self.ids)
        used = np.flatnonzero(query)
        up = query[used] < 0
        seen = np.zeros(size, bool)
        if own is not None:
            seen[self.ids == own] = True
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for depth in range(0, size, step):
            last = min(depth + step, size)
            forward, backward = self.order[depth:last, used[up]], self.order[size - last:size - depth, used[~up]]
            new = np.zeros(size, bool)
            new[forward.ravel()] = True
            new[backward.ravel()] = True
            new = np.flatnonzero(new & ~seen) if len(used) else np.flatnonzero(~seen)
            seen[new] = True
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            edge = np.where(up, self.sorted[last - 1, used], self.sorted[size - last, used])
            bound = int(edge @ query[used])
            if (len(scores) == k and bound < scores[-1]) or seen.all():
                break
        return places, scores


def scaled(vector, factor: int = 1024):
    """Column of ``floor(factor * x)`` per component; NULL unless all components are finite."""
    def start():
        def whole(values):
            if not values or None in values:
                return None
            numbers = np.floor(np.array(values, float) * factor)
            return numbers.astype(np.int64).tolist() if np.isfinite(numbers).all() else None

        return lambda vectors: pa.array([whole(v) for v in vectors.to_pylist()], pa.list_(pa.int64()))

    return batch_function(start, "array<long>")(vector)


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, block: int = 2048,
                    queries_at_once: int = 2048) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows.  Components count as ``floor(1024 * x)``.  Every other row is a
    candidate; equal scores rank by ``vec_id``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``.

    Candidates and queries are dealt into blocks of about ``block`` and
    ``queries_at_once`` rows by id hash, and every pair of blocks meets in one
    task, which returns ``k`` rows per query; a task holds two blocks however
    large the table is.  Candidate rows are copied once per block of queries.

    Rows without an id, or whose vector is NULL, empty or holds a NULL or
    non-finite component, take no part.  Only vectors of a query's length are
    its candidates.  Of rows that repeat an id only one (the smallest vector)
    counts.  Fewer than ``k`` candidates are all returned; other columns are
    ignored.
    """
    usable = write_table(
        vectors.where("vec_id IS NOT NULL").select("vec_id", scaled(F.col("embedding")).alias("v"),
                                                   F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("v IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "vectors")
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-rows // block) or 1, -(-asking // queries_at_once) or 1

    def dealt(column, parts):
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    candidates = usable.select("vec_id", "v", dealt("vec_id", blocks).alias("part"), every(query_blocks).alias("ask"))
    queries = usable.where("asks").select("vec_id", "v", every(blocks).alias("part"),
                                          dealt("vec_id", query_blocks).alias("ask"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        sizes = np.array([len(v) for v in offered["v"]])
        lists = {}
        for size in set(sizes.tolist()):
            chosen = offered.filter(pa.array(sizes == size))
            lists[size] = SortedLists(np.array(chosen["vec_id"]),
                                      np.array(chosen["v"].combine_chunks().flatten()).reshape(-1, size))
        for query, vector in zip(asked["vec_id"].to_pylist(), asked["v"]):
            inside = lists.get(len(vector))
            if inside is not None:
                places, scores = inside.top(np.array(vector.values), k, query)
                found += zip([query] * len(places), inside.ids[places].tolist(), scores.tolist())
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = (queries.groupBy("part", "ask").cogroup(candidates.groupBy("part", "ask"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
