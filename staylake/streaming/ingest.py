"""Structured Streaming ingestion of the feeds.

Feeds land as files; each stream reads new files as they arrive and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.

Reservations and folios are change feeds: each micro-batch is reduced to its
newest version per document id and appended to a version log.  The current
table is the newest version per id over the log (merge on read), so a batch
replayed after a failure, or an older version arriving late, changes nothing.
``compact_versions`` folds the log into a newest-version table from time to
time, so reads do not grow with the number of batches.

Till revenue is kept per hour.  Transactions go to a log partitioned by day, and
each batch recounts only the hours it touches from there.  So the stream itself
remembers nothing, and rows still count once however late or often they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.folios import effective_charges
from ..operators.reservations import with_flat_attributes
from ..operators.versions import newest_by_instant, newest_per_key
from ..sources.schemas import FOLIOS, MONEY, POS_TRANSACTIONS, RESERVATIONS


def read_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``path`` (a folder, a glob or a single file).

    A stream source watches a folder; a single file is watched through a glob
    that matches only that file.
    """
    reader = spark.readStream.schema(schema)
    if path.rstrip("/").endswith(".parquet") and not any(c in path for c in "*?["):
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process all waiting input, then stop; the next run goes on from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_newest_versions(stream: DataFrame, key: str, timestamp_text: str, log_path: str,
                           checkpoint: str) -> None:
    """Append each micro-batch's newest version per ``key`` to the version log."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        (newest_by_instant(batch, key, timestamp_text)
         .withColumn("_batch_id", F.lit(batch_id))
         .write.mode("append").parquet(log_path))

    run_available(stream.writeStream.foreachBatch(merge_batch), checkpoint)


def current_versions(spark: SparkSession, log_path: str, key: str, timestamp_text: str,
                     compacted: Compaction | None = None) -> DataFrame:
    """Newest version per ``key`` over the version log.

    With a ``compacted`` table only log batches written after it are read
    next to it, so reads stop growing with the number of batches.
    """
    log = spark.read.parquet(log_path)
    if compacted is not None:
        log = (spark.read.parquet(compacted.path)
               .unionByName(log.filter(F.col("_batch_id") > F.lit(compacted.through_batch))))
    return newest_by_instant(log, key, timestamp_text).drop("_batch_id")


class Compaction:
    """A newest-version table folded from the log up to ``through_batch``."""

    def __init__(self, path: str, through_batch: int):
        self.path = path
        self.through_batch = through_batch


def compact_versions(spark: SparkSession, log_path: str, key: str, timestamp_text: str, out_path: str,
                     previous: Compaction | None = None) -> Compaction:
    """Fold the log (after ``previous``) into a new newest-version table at ``out_path``.

    The log itself is left as it is; readers pass the returned compaction to
    ``current_versions``.  Only one version per key is written, so the table
    grows with the documents, not with how often they were polled.
    """
    log = spark.read.parquet(log_path)
    through = log.agg(F.max("_batch_id")).first()[0]
    rows = log if previous is None else (
        spark.read.parquet(previous.path)
        .unionByName(log.filter(F.col("_batch_id") > F.lit(previous.through_batch))))
    (newest_by_instant(rows, key, timestamp_text)
     .write.mode("errorifexists").parquet(out_path))
    return Compaction(out_path, through if through is not None else -1)


def incremental_reservations(spark: SparkSession, feed_path: str, log_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             compacted: Compaction | None = None) -> DataFrame:
    """Ingest the reservation feed and return the newest version per id (flat).

    ``compacted`` (from ``compact_versions``) limits the log read to later batches."""
    stream = read_feed_stream(spark, feed_path, RESERVATIONS, max_files_per_trigger)
    ingest_newest_versions(stream, "id", "modified", log_path, checkpoint)
    latest = with_flat_attributes(current_versions(spark, log_path, "id", "modified", compacted))
    return latest.select("id", "status", "arrival", "departure", "modified")


def incremental_folios(spark: SparkSession, feed_path: str, log_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       compacted: Compaction | None = None) -> DataFrame:
    """Ingest the folio feed; return the effective charges of each folio's newest poll."""
    stream = read_feed_stream(spark, feed_path, FOLIOS, max_files_per_trigger)
    ingest_newest_versions(stream, "id", "updated", log_path, checkpoint)
    charges = effective_charges(current_versions(spark, log_path, "id", "updated", compacted))
    return charges.select("folio_id", "charge_id", "service_date", "gross")


def pos_hourly_stream(spark: SparkSession, feed_path: str, log_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Till revenue per point of sale and hour, updated as transactions stream in."""
    sales_path, totals_path = f"{log_path}/sales", f"{log_path}/totals"
    hour = F.date_trunc("hour", "sold_at").cast("timestamp").alias("window_start")

    def recount(batch: DataFrame, batch_id: int) -> None:
        sales = batch.dropDuplicates(["transaction_id"]).withColumn("day", F.to_date("sold_at"))
        sales.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(sales_path)
        touched = batch.select("pos_id", F.to_date("sold_at").alias("day"), hour).distinct()
        # Only the folders of the days in the batch are read.
        logged = spark.read.schema(sales.schema).parquet(sales_path).withColumn("window_start", hour)
        (logged.join(touched, ["day", "pos_id", "window_start"], "left_semi").dropDuplicates(["transaction_id"])
         .groupBy("pos_id", "window_start").agg(F.count("*").alias("transactions"), F.sum("net").cast(MONEY).alias("net"))
         .withColumn("_batch_id", F.lit(batch_id)).write.mode("append").parquet(totals_path))

    stream = read_feed_stream(spark, feed_path, POS_TRANSACTIONS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(recount), checkpoint)
    final = newest_per_key(spark.read.parquet(totals_path), ["pos_id", "window_start"], [F.col("_batch_id").desc()])
    return final.select("pos_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "transactions", "net")
