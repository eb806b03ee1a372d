"""Session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a caller may apply when building a session for these jobs.  Adaptive
# execution coalesces the small shuffles that per-company work produces and
# splits skewed partitions of the few names or symbols that dominate.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The payload intake keeps every payload id it has seen so that late
    # repeats count once; RocksDB holds that state on local disk instead of
    # the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds tables written between the steps of a job.

    That is ``spark.checkpoint.dir`` when set, else the folder given to
    ``SparkContext.setCheckpointDir``.  A local session without either gets a
    temporary folder.  On a cluster a folder on one machine would lose data, so
    a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="registry-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


# Removes the shuffle files of a statement when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet under the checkpoint folder and read it back.

    The written table survives the loss of executors, unlike cached blocks, and
    the plan that reads it starts from files rather than the whole lineage.  So the
    shuffle files behind it go at once; otherwise they fill the disks until the driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
