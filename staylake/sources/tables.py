"""Readers for the feeds and reference lists stored as Parquet.

``read_table(spark, base_dir, name)`` reads ``<base_dir>/<name>.parquet`` with
the declared schema.  Projections and filters applied later are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a remote table in ``num_partitions`` parallel range queries.

    Each task reads one slice of ``partition_column`` (a numeric or date key
    such as the sequence id), so a large table is not pulled through a single
    connection; filters applied later are pushed into each query.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def read_rule_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an ordered rule list from text files: one rule per line.

    Lines are trimmed of blanks, tabs and carriage returns, empty lines are
    dropped, and ``priority`` is the line number, so file order is kept
    without a global sort.  Each file is read whole so that the order is its
    own line order.
    """
    lines = spark.read.text(path, wholetext=True)
    return (lines.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
            .select((F.col("pos") + 1).cast("int").alias("priority"),
                    F.regexp_replace("line", r"^\s+|\s+$", "").alias("pattern"))
            .filter(F.length("pattern") > 0))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).reservations``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
