"""Session construction and the shared work folder.

Every table a job writes goes below the folder the cluster names in
``spark.checkpoint.dir``.  Each write lands in a fresh, uniquely named folder,
so a job never deletes or overwrites anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings tuned for wide shuffles on a large cluster; AQE re-plans joins and
# coalesces small partitions at runtime, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for a large cluster reading tens of terabytes.  Batch shuffles start
# with many partitions and adaptive execution merges them to the advisory size,
# so one setting serves small and large runs; a partition four times the median
# and above the threshold counts as skewed and is split.  Streams do not use
# adaptive execution: their state partitions follow spark.sql.shuffle.partitions,
# which is left to the caller.  Broadcasts stay behind Spark's size check.
# Stream state lives in RocksDB, off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "staylake", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the package's default settings.

    ``cluster`` adds ``CLUSTER_CONF``; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    A cluster must name a shared folder in ``spark.checkpoint.dir``.  Only a
    local-mode session without one gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="staylake-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession) -> str:
    """Folder below the checkpoint dir that holds the tables jobs write."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/staylake-tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one write of table ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written files back cuts the lineage, so later steps and
    retries after a lost executor start from durable files.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    out = df
    if partition_by:
        # One shuffle by the partition columns keeps the file count near the
        # number of table partitions; adaptive execution splits large ones.
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` of the session's catalog by ``df`` and return it.

    The rows go to a new folder, and the name is switched to it once they are all
    written: readers see the last run's table or this one, never a part.  Files of
    earlier runs are left for whoever looks after the folder.
    """
    spark, path = df.sparkSession, new_table_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"`{name}`")
