"""Session settings and shared storage locations.

Jobs that write tables or stream checkpoints put them under the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir``. That folder must be reachable from every executor
(HDFS, S3, a shared mount), so a lost executor's work can be redone from what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tickwise",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with the settings every tickwise job expects.

    Times are UTC, AQE is on so shuffle partitions coalesce and skewed partitions split at
    run time, stream state lives in RocksDB, and the web UI is off. ``shuffle_partitions`` should be sized so that one
    shuffle partition holds roughly 100-200 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Stream state (window sums, per-tick and per-symbol state) kept off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session that runs in one process (master ``local``, as in tests)
    gets a temporary folder; on a cluster that is an error, since a machine-local folder
    would lose work with its executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a folder shared by all executors "
            "for tables and stream checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickwise/{job}/{uuid.uuid4().hex}"
