"""Choose documents so that every source contributes its target share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import write_table

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BITS = 8


def word_count(text: str | Column = "text") -> Column:
    """Number of words in a text; 0 for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code point
    order, NULL last, get ``weights`` in turn and split ``share`` times all
    words by weight.  None gets more than ``most`` times its own size: what is
    over goes to the others by weight until no source is above.  Returns
    ``source``, ``source_size`` and ``target``.

    With sources sorted by how soon they fill up, a source is full exactly if
    an even level for it and all later ones would exceed its limit, so running
    sums over the source list settle all of them at once.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (sources.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = limited.withColumn("level", level).withColumn(
        "full", F.col("level") * F.col("weight") >= F.col("limit"))
    # The first source that is not full sets the level of all later ones; levels fall from there.
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        shared * F.col("weight")).alias("target"))


def _bucket(level: int) -> Column:
    """Bits of the hash that ``level`` looks at, the highest first."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Hash below which the documents of a source add up to its budget.

    ``sizes`` has ``source``, ``size`` and ``hash``; ``budgets`` has ``source``
    and ``budget``.  Words are summed by source and the first bits of the hash.
    The budget ends in one bucket, and only that bucket is split by the next
    bits, until it holds a single hash value; that value is taken if this
    brings the sum closer.  Larger budgets include what smaller ones take.

    Returns ``source``, ``last`` (unsigned comparison by ``numeric_hash``) and
    ``take_last``.  Sources whose budget covers everything have NULL ``last``.
    """
    rows = (sizes.where("size > 0").join(budgets, sizes["source"].eqNullSafe(budgets["source"]))
            .select(budgets["source"], "size", "hash", "budget"))
    settled = None
    for level in range(64 // BITS):
        buckets = rows.groupBy("source", "budget", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("one"), F.max("hash").alias("other"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edges = write_table(
            buckets.withColumn("upto", upto)
            .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("size") <= F.col("budget")))
            .withColumn("left", F.col("budget") - (F.col("upto") - F.col("size"))), "mixing_edges")
        single = edges.where("one = other").select(
            "source", F.col("one").alias("last"), (F.col("left") * 2 > F.col("size")).alias("take_last"))
        settled = single if settled is None else settled.unionByName(single)
        open_edges = edges.where("one != other").select(
            F.col("source").alias("edge_source"), F.col("bucket").alias("edge_bucket"), "left")
        if open_edges.isEmpty():
            break
        rows = (rows.join(open_edges, F.col("source").eqNullSafe(F.col("edge_source"))
                          & (_bucket(level) == F.col("edge_bucket")))
                .select("source", "size", "hash", F.col("left").alias("budget")))
    return settled


def unsigned_below(a: Column, b: Column) -> Column:
    """Whether the 64-bit pattern ``a`` is below ``b`` as an unsigned number."""
    lowest = F.lit(-(1 << 63)).cast("long")
    return a.bitwiseXOR(lowest) < b.bitwiseXOR(lowest)


def _mix_plan(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """What decides over the documents of each source ``of``: whole passes and the hash limit of the last one."""
    targets = write_table(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))),
                                        F.lit(0)).cast("int")), "mixing_targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    last = hash_thresholds(sizes, budgets).withColumnRenamed("source", "ended")
    return write_table(targets.join(last, F.col("source").eqNullSafe(F.col("ended")), "left")
                       .drop("ended").withColumnRenamed("source", "of"), "mixing_plan")


def _id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"))


def _sizes(documents: DataFrame) -> DataFrame:
    return write_table(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                        word_count().alias("size"), _id_hash().alias("hash")), "document_sizes")


def _copies(hash_value: Column, prefix: str = "") -> Column:
    """How often the plan in the row takes a document with this hash."""
    whole, last, take_last = (F.col(prefix + c) for c in ("whole", "last", "take_last"))
    below = unsigned_below(hash_value, last) | ((hash_value == last) & take_last)
    return whole + F.coalesce(below, F.lit(False)).cast("int")


def mix_sources(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (see ``source_targets``), ``copies`` and ``taken`` (words, with
    repeats).  A source is taken whole as often as its target holds it; the rest
    goes to the documents with the smallest hashes of their ids, so that runs
    agree and no source misses its target by more than one document.

    NULL texts have size 0; NULL is a source like any other; rows that repeat
    an id, or have none, share a hash and are taken or left together; other
    columns are ignored; an empty table gives an empty result.
    """
    sizes = _sizes(documents)
    plan = _mix_plan(sizes, weights, share, most)
    return (sizes.join(plan, sizes["source"].eqNullSafe(plan["of"]))
            .withColumn("copies", _copies(F.col("hash")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """The mixed documents themselves, each as many times as the mix takes it.

    Texts meet only the short list of sources, so they are not shuffled while
    that list is small enough to broadcast.
    """
    plan = _mix_plan(_sizes(documents), weights, share, most).select(
        *[F.col(c).alias(f"__{c}") for c in ("of", "whole", "last", "take_last")])
    return (documents.join(plan, documents["source"].cast("string").eqNullSafe(plan["__of"]))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), _copies(_id_hash(), "__"))))
            .select(*documents.columns))
