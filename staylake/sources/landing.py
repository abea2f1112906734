"""Landing raw feed documents as JSON lines.

Documents fetched from the property-management API are stored as UTF-8 JSON
lines, one folder per feed and landing, so a new landing never touches an
earlier one.  They are read back with the feed's declared schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def land_json(df: DataFrame, root: str, feed: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` as JSON lines in a new folder below ``root/feed``; return the folder.

    With ``partition_by`` the documents land in one sub-folder per value (the
    partition columns go into the folder names, not the documents), so a
    reader of one property or month opens only its own files.
    """
    path = f"{root.rstrip('/')}/{feed}/landing={uuid.uuid4().hex}"
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("errorifexists").option("encoding", "UTF-8").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_landed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All landings of one feed, read with the feed's declared schema."""
    return spark.read.schema(SCHEMAS[feed]).option("encoding", "UTF-8").json(f"{root.rstrip('/')}/{feed}/landing=*")


def as_documents(df: DataFrame, feed: str) -> DataFrame:
    """One row per document: feed name, document id and the document as JSON text."""
    return df.select(F.lit(feed).alias("feed"), F.col("id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("doc"))
