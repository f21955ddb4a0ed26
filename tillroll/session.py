"""Spark session settings for the shop jobs.

The jobs rely on adaptive execution for three things: turning a join into a
broadcast only after the runtime size of a side is known to be small,
splitting a skewed shuffle partition (product 7 sits on a tenth of all order
lines, one shopper places a few per cent of all orders), and coalescing small
shuffle partitions.  ``shop_session`` sets those options; callers with their
own session should set them too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources.sinks import output_root, remove_folder

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state on local disk with checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state would look up every key once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
}


def shop_session(master: str | None = None, app_name: str = "tillroll",
                 shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are planned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def recurse_freely(spark: SparkSession) -> None:
    """Lift the session's limits on recursive queries, which end by themselves here.

    The category walks stop at roots, missing parents and repeated nodes, so a
    deep tree is no reason to fail.  The limits apply when a query runs.
    """
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def steps_folder(spark: SparkSession) -> str:
    """Where the intermediate tables of this application lie: all in one folder.

    It is in the shared checkpoint folder that the cluster names in
    ``spark.checkpoint.dir``, else in the job output folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or output_root(spark)
    return f"{root.rstrip('/')}/steps-{spark.sparkContext.applicationId}"


def cut_lineage(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Iterative jobs call this once per step so their plans stay short and a
    lost executor recomputes one step only.  A written table also has its true
    size; a checkpoint keeps the estimate of the plan it cuts, which multiplies
    with every join until planning alone takes minutes.  ``by`` names a column
    with few values that each get a folder of their own.
    """
    path = f"{steps_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_steps(spark: SparkSession) -> None:
    """Delete the intermediate tables of this application, once its results are written."""
    remove_folder(spark, steps_folder(spark))


# Largest row count a join side may have to be broadcast by a hint.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else ``df`` as is.

    The check reads at most ``max_rows + 1`` rows, so it costs little even on
    a large table.  A side that is too large is left to the planner and to
    adaptive execution, which pick a shuffle join from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_derived(df: DataFrame, source: DataFrame,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df``, which has at most one row per row of ``source``, if that is small.

    The bound is proven on the source with a bounded count, so an expensive
    derivation (a recursive walk, say) is not run just to be counted.
    """
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
