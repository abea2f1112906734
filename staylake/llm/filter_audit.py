"""How text filters overlap: what each removes, under every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import write_table

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["docs", "good", "toxic"]


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``failed``: the letters of the filters that each document fails.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    2 % capital letters.  D: one of ``#$%&*|``.  E: the same text as a document
    with a smaller id.  NULL texts count as empty.  Documents without an id have
    no smaller one, so they never fail E, nor do repeated rows of the first one.

    The texts are read once; copies are found among their checksums, first
    reduced to the smallest id of each, so a text that a third of all documents
    share costs no task more than its own rows.
    """
    texts = documents.select("doc_id", F.col("source").cast("string").alias("source"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    rules = {"A": n < 200, "B": 100 * distinct < 50 * n, "C": 100 * capitals > 2 * F.length("text"),
             "D": F.col("text").rlike("[#$%&*|]")}
    marked = write_table(counted.select(
        "doc_id", "source", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_id"),
        F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in rules.items()]).alias("failed")),
        "filter_failures")
    first = (marked.where("doc_id IS NOT NULL").groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
             .withColumnRenamed("text_id", "first_text"))
    found = marked.join(first, (F.col("text_id") == F.col("first_text")) & (F.col("doc_id") == F.col("first_id")), "left")
    is_copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return found.select("doc_id", "source", F.concat("failed", F.when(is_copy, "E").otherwise("")).alias("failed"))


def removal_intervals(filters: str, failed: str) -> Iterator[tuple[int, int, int]]:
    """Where a document that fails ``failed`` is removed, as ``(step, from rank, to rank)``.

    All orders of ``filters`` are ranked lexicographically.  The orders that
    share their first letters have consecutive ranks, which the Lehmer digits of
    those letters give; so the first failed letter settles a whole interval.
    """
    def walk(left: str, rank: int, step: int):
        size = factorial(len(left) - 1)
        for digit, letter in enumerate(left):
            start = rank + digit * size
            if letter in failed:
                yield step, start, start + size
            elif len(left) > 1:
                yield from walk(left.replace(letter, ""), start, step + 1)

    return walk("".join(sorted(filters)), 0, 1)


def _per_filter(filters: str, value) -> Column:
    """Array with the sum of ``value(letter)`` for each filter."""
    return F.array(*[F.coalesce(F.sum(value(letter)), F.lit(0)) for letter in filters])


def filter_interactions(failures: DataFrame, filters: str, part: str = "part") -> DataFrame:
    """Audit every order of ``filters`` within each ``part``.

    ``failures`` has one row per document: ``part``, ``failed`` (letters of
    the filters it fails), ``good`` and ``toxic`` (booleans; NULL counts as
    false).  Returns ``part``, ``filter_order``, ``step`` and the documents
    ``kept`` after that step and ``removed`` in it; of those that fail the step's
    filter, how many were gone before (``redundant``) and how many fail no other
    (``unique_fails``); the good and toxic ones removed; and ``shapley``, all
    removals by that filter over all orders.  An empty table gives no rows.

    Documents are first counted by the set of filters they fail.  Each set adds
    its count where an interval of orders starts and takes it back where the
    interval ends; a running sum over the ranks gives the removals of all
    orders at once, so the work after counting does not depend on the number of
    documents.
    """
    spark, filters = failures.sparkSession, "".join(sorted(filters))
    orders = ["".join(p) for p in permutations(filters)]
    yes = {name: F.sum(F.when(F.col(name), 1).otherwise(0)).alias(name) for name in ("good", "toxic")}
    counts = write_table(failures.groupBy(F.col(part).alias("part"), "failed")
                         .agg(F.count("*").alias("docs"), *yes.values()), "filter_counts")

    fails = F.col("failed").contains
    totals = counts.groupBy("part").agg(
        F.sum("docs").alias("all_docs"),
        _per_filter(filters, lambda f: F.when(fails(f), F.col("docs"))).alias("fails"),
        _per_filter(filters, lambda f: F.when(F.col("failed") == f, F.col("docs"))).alias("unique_fails"),
        # The failed filters come first equally often.
        _per_filter(filters, lambda f: F.when(fails(f), F.col("docs") * len(orders) / F.length("failed"))
                    .cast("long")).alias("shapley"))

    sets = ["".join(f for i, f in enumerate(filters) if n >> i & 1) for n in range(1 << len(filters))]
    intervals = spark.createDataFrame([(s, *i) for s in sets for i in removal_intervals(filters, s)],
                                      "failed string, step int, first int, last int")
    # The intervals depend on the number of filters alone.
    hit = counts.join(F.broadcast(intervals), "failed")
    edges = [hit.select("part", "step", F.col(at).alias("rank"), *[(sign * F.col(m)).alias(m) for m in MEASURES])
             for at, sign in (("first", 1), ("last", -1))]
    zeros = (totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
                     *[F.lit(0).cast("long").alias(m) for m in MEASURES]))
    changes = (edges[0].unionByName(edges[1]).unionByName(zeros).groupBy("part", "step", "rank")
               .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.select("part", "step", "rank", *[F.sum(m).over(along).alias(m) for m in MEASURES])
               .where(F.col("rank") < len(orders)))

    names = F.broadcast(spark.createDataFrame(list(enumerate(orders)), "rank int, filter_order string"))
    letter = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1)))
    so_far = F.sum("docs").over(Window.partitionBy("part", "rank").orderBy("step"))
    return (removed.withColumn("gone", so_far).join(names, "rank").join(totals, "part").withColumn("f", letter)
            .select("part", "filter_order", "step", (F.col("all_docs") - F.col("gone")).alias("kept"),
                    F.col("docs").alias("removed"),
                    (F.element_at("fails", F.col("f")) - F.col("docs")).alias("redundant"),
                    F.element_at("unique_fails", F.col("f")).alias("unique_fails"),
                    F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
                    F.element_at("shapley", F.col("f")).alias("shapley")))


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_interactions`` of the text filters within each source.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) says which documents are good
    or toxic; one that is labelled several times counts if any row says so.
    Documents without a source form the part named by the empty string.
    """
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failures = text_failures(documents).join(known, "doc_id", "left")
    return filter_interactions(failures.withColumn("part", F.coalesce("source", F.lit(""))), "ABCDE")
