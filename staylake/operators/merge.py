"""Keyed table maintenance that is safe to rerun.

Each function returns the table's next state as a DataFrame; writing it is a
separate step (``session.write_table`` or a partition overwrite), so a state
can be checked before it is stored.  All merges are anti-join + union: the
target and the batch are shuffled once on the key, and no row of the target is
ever sent to the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .versions import newest_per_key


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str],
                  order: list[Column] | None = None) -> DataFrame:
    """Replace target rows whose key is in the batch; the batch's first row in ``order`` wins.

    NULL is a key value like any other, so a rerun replaces such rows too."""
    winners = newest_per_key(batch, keys, order) if order else batch.dropDuplicates(keys)
    replaced = winners.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = reduce(and_, [target[k].eqNullSafe(replaced[f"_new_{k}"]) for k in keys])
    kept = target.join(replaced, same, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def replace_groups(target: DataFrame, batch: DataFrame, parents: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Remove every row of each changed parent, then add the parent's new rows.

    ``parents`` lists the changed parents, including those that now have no
    rows in ``batch``, so their old rows disappear.
    """
    kept = target.join(parents.select(*parent_keys).distinct(), parent_keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_snapshot(target: DataFrame, batch: DataFrame, keys: list[str],
                    snapshot_col: str = "import_date", order: list[Column] | None = None) -> DataFrame:
    """Upsert within each snapshot date of the batch; other dates are untouched."""
    return upsert_by_key(target, batch, keys + [snapshot_col], order)


def update_where(df: DataFrame, scope: Column, assignments: dict[str, Column]) -> DataFrame:
    """Change the given columns only on rows in ``scope``; a NULL scope is out.

    Every new value and the scope itself are computed from the row as it was,
    so assignments never see each other's results.
    """
    inside = F.coalesce(scope, F.lit(False))
    return df.withColumns({c: F.when(inside, v).otherwise(F.col(c)) for c, v in assignments.items()})


def changed_groups(current: DataFrame, earlier: DataFrame, key: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``current`` whose group has other rows than it had in ``earlier``, or is new.

    Groups (rows with one ``key``) are compared by the number and the summed
    checksums of their rows, so a hot key sends one row per task.  Columns named in
    ``ignore``, such as the run's date, don't count.
    """
    columns = [c for c in current.columns if c not in ignore]

    def summary(df):
        checksum = F.xxhash64(*columns).cast("decimal(38,0)")
        return df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"), F.sum(checksum).alias("_checksum"))

    same = summary(current).join(summary(earlier), ["_key", "_n", "_checksum"], "left_semi")
    return current.join(same, current[key] == same["_key"], "left_anti")


def high_water_mark(local: DataFrame, seq: str):
    """Largest sequence number stored locally (None for an empty table)."""
    return local.agg(F.max(seq)).first()[0]


def rows_above_high_water(remote: DataFrame, local: DataFrame, seq: str) -> DataFrame:
    """Remote rows whose sequence number exceeds the largest one stored locally.

    The mark is one scalar; as a literal filter it reaches the remote scan
    (Parquet row-group skipping or a JDBC WHERE clause).  An empty local table
    has no mark and loads everything.
    """
    mark = high_water_mark(local, seq)
    return remote if mark is None else remote.filter(F.col(seq) > F.lit(mark))


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle rows so each table partition is written by few tasks.

    Without it every task writes one small file per date it holds (tasks x
    dates files).  The rebalance hint groups rows by the partition column, and
    adaptive execution splits a date too large for one task and merges small
    ones, so a date holding a large share of the rows does not land on one task.
    """
    return df.hint("rebalance", partition_col)


class PartitionedTable:
    """A date-partitioned Parquet table created by the current run.

    ``rewrite`` replaces only the partitions present in a batch (dynamic
    partition overwrite) inside the folder this object created; earlier
    partitions are never touched.
    """

    def __init__(self, path: str, partition_col: str):
        self.path = path
        self.partition_col = partition_col

    @classmethod
    def create(cls, df: DataFrame, name: str, partition_col: str) -> "PartitionedTable":
        from ..session import new_table_path

        table = cls(new_table_path(df.sparkSession, name), partition_col)
        rebalanced(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(table.path)
        return table

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(self.path)

    def rewrite(self, batch: DataFrame) -> None:
        (rebalanced(batch, self.partition_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_col).parquet(self.path))
