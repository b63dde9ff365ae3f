"""Session construction and the shared work folder for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "roadpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time (all ``ts`` columns are epoch milliseconds read as UTC
    instants), adaptive execution with partition coalescing and skew-join
    splitting, broadcast joins for sides Spark estimates under 64 MB, Arrow for pandas exchanges, streaming state in RocksDB (kept
    on local disk and in checkpoints rather than on the JVM heap, so keyed
    state such as seen-record sets can outgrow memory), and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; it is read, never
    invented. Only a local-mode session without the setting gets a fresh
    private folder, which is then also registered as the session's
    checkpoint folder. Sessions without a SparkContext (Spark Connect) must
    carry the setting.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        context = None
    if not root and context is not None:
        root = context.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running roadpulse jobs")
    root = tempfile.mkdtemp(prefix="roadpulse-")
    context.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root.

    Each run gets its own folder, so reruns never read another run's state
    by accident and nothing has to be deleted first.
    """
    return f"{checkpoint_root(spark)}/roadpulse/{job}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back, so that steps which
    read it several times don't compute it again."""
    folder = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


__all__ = ["build_session", "checkpoint_root", "run_folder", "stored_once"]
