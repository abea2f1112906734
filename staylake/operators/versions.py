"""Keep the newest version of each document.

Feeds are polled repeatedly, so one reservation or folio arrives in several
versions and as exact repeats, in no particular order.  ``newest_per_key``
keeps one row per key with a ``row_number`` window.  Spark plans a filter on
``row_number() == 1`` with a partial group limit before the shuffle, so each
task already drops the older versions it holds and only candidates cross the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, instant, local_date


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (put the newest first)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(window))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def newest_by_instant(df: DataFrame, key: str, timestamp_text: str) -> DataFrame:
    """Newest version by an ISO timestamp text compared as an instant."""
    return newest_per_key(df, [key], [instant(F.col(timestamp_text)).desc_nulls_last(),
                                      F.col(timestamp_text).desc_nulls_last()])


def versions_as_seen(df: DataFrame, key: str, timestamp_text: str, dates: list, known_from: Column) -> DataFrame:
    """The versions that stood on past ``dates``, each with the dates it stood on (``seen_on``).

    On each date the newest version changed by then stands; before the first known
    change the earliest version stands in, from ``known_from`` on.  A version that
    stood on no date is left out.  Change dates are the calendar dates written in
    ``timestamp_text``.

    All versions of a document are sorted once, by their change, after they have been
    brought together.  Dropping some of them before that would mean sorting whole input splits
    of nested documents in memory, and few documents have versions to drop.
    """
    days = sorted(dates)
    listed = F.array(*[as_date(d) for d in days])

    def position(day):
        """Position in ``days`` of the first date on which something dated ``day`` is known; never if undated."""
        return F.when(day.isNull(), len(days)).otherwise(F.size(F.filter(listed, lambda d: d < day)))

    def between(start, until):
        return F.slice(listed, start + 1, F.greatest(until - start, F.lit(0)))

    text = F.col(timestamp_text)
    rows = df.withColumns({"_at": F.unix_micros(instant(text)), "_slot": position(local_date(text))})
    newest_first = Window.partitionBy(key).orderBy(F.col("_at").desc_nulls_last(), text.desc_nulls_last())
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    every = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A version stands until a newer one is known; one replaced before the next date stood on none.
    stood = between(F.col("_slot"), F.coalesce("_replaced", F.lit(len(days))))
    earliest = F.col("_at").eqNullSafe(F.col("_first_at")) & ~F.struct("_at").eqNullSafe(F.col("_newer_at"))
    before = F.when(earliest, between(position(known_from), F.col("_first_known")))
    return (rows.withColumns({"_replaced": F.min("_slot").over(newer), "_first_known": F.min("_slot").over(every),
                              "_first_at": F.min("_at").over(every),
                              "_newer_at": F.lag(F.struct("_at")).over(newest_first)})
            .withColumn("seen_on", F.explode(F.filter(F.array(before, stood), lambda seen: F.size(seen) > 0)))
            .drop("_at", "_slot", "_replaced", "_first_known", "_first_at", "_newer_at"))
