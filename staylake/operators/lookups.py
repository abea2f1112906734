"""Dimension lookups that never add rows.

A lookup is a left join that fills one column.  The dimension is first reduced
to one row per key, so duplicate keys in a reference list cannot multiply fact
rows.  Join strategy is left to the planner: reference lists are a few
kilobytes and are broadcast by Spark's size-checked automatic broadcast, while
fact-sized maps (the numeric id map) fall back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_per_key(dim: DataFrame, key: str, value: str, *carry: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``value`` (and its ``carry`` columns)."""
    if not carry:
        return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
    best = F.min_by(F.struct(value, *carry), F.col(value)).alias("_best")
    return (dim.filter(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in (value, *carry)]))
