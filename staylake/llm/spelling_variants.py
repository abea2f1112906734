"""Words one letter apart, and the common form that each rare variant belongs to."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import write_table

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Distinct words a task counts before it passes the counts on.
BATCH_WORDS = 200_000


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts.

    Only A-Z are lower-cased.  NULL texts hold no words.  Tasks add up their
    counts before the shuffle, so a frequent word costs one row per task.
    """
    def count(batches):
        def rows(counts):
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(LETTERS.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(seen) > BATCH_WORDS:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    texts = documents.select(F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` (both ways round) that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct strings in ``word`` and their counts in ``n``.

    A word is cut into two chunks, its first and its second half.  One edit leaves
    one of them whole: the first where it was, the second moved by at most one
    place.  So a word offers its two chunks, and every other word, for each length
    that is within one of its own, the pieces at the places where such a chunk
    could stand.  Equal ones are joined, and the edit distance decides.
    """
    size = F.length("word")

    def pieces(length):
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(part).alias("part"), piece.alias("piece")) for part, piece in
                ((1, F.substring("word", F.lit(1), half)), (2, F.right("word", length - half)))]

    chunks = words.select("word", F.explode(F.array(*pieces(size))).alias("c"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.explode(F.array(*[p for shift in (-1, 0, 1) for p in pieces(size + shift)])).alias("c"))
    return (chunks.join(grams, "c").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n").distinct())


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The established form of every word.

    ``words`` has ``word`` (distinct) and ``n``; shorter and rarer words are left
    out.  A word's ``form`` is its most frequent near word (of equally frequent
    ones the first in code-point order) if that is at least ``ratio`` times as
    frequent, else NULL.  ``root`` follows forms to the last one.  Also returns
    ``n``, ``n_near`` (number of near words) and ``form_n``.  An empty table gives
    an empty result.
    """
    words = write_table(words.select("word", "n").where(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling_words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.rarity"))
    found = write_table(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), value).alias(name)
          for name, value in (("form", F.col("best.near")), ("form_n", F.col("form_n")))]), "spelling_forms")
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``root`` until it has no link of its own.

    Every round doubles the steps taken.  Counts at least double along a chain, so
    few rounds are needed; each is a written table.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = write_table(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
