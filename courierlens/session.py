"""Session helpers: the settings every job in this package assumes."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the operators rely on. Time windows are UTC-aligned, so the session time zone must be
# UTC; adaptive execution coalesces small shuffles and splits skewed partitions at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "courierlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this package relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20,
                 large_state: bool = True) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` on ``total_cores`` executor cores.

    Input splits and shuffle partitions target ``partition_bytes`` each (so a task's data fits
    comfortably in executor memory), with at least three waves of tasks per core; adaptive
    execution then merges small shuffle partitions and splits skewed ones. ``large_state`` selects
    the RocksDB state store, which keeps streaming state off the JVM heap.
    """
    by_size = -(-int(input_bytes) // int(partition_bytes))
    partitions = max(3 * int(total_cores), by_size)
    conf = {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
    if large_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    return conf


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the operators rely on in an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. A cluster must name a shared folder there.
    Only a local session without one gets a fresh scratch folder, which is then registered as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="courierlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_name() -> str:
    """A unique folder name for one run; names sort by the time they were made."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run.

    In a local session the folder is created on the local file system; on a cluster only a unique
    path under the shared root is named, and Spark creates it when it writes there.
    """
    root = checkpoint_root(spark)
    local_fs = "://" not in root or root.startswith("file:")
    if spark.sparkContext.master.startswith("local") and local_fs:
        local_root = root[len("file:"):] if root.startswith("file:") else root
        os.makedirs(local_root, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local_root)
    return f"{root}/{name}-{uuid.uuid4().hex}"
