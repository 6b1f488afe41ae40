"""Session settings the jobs are designed for, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution (runtime join strategy,
# partition coalescing and skew splitting), UTC session time, and RocksDB for streaming state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "erpweave", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Jobs that write working tables (merge targets, stream checkpoints, published files) put
    them under this folder, which every executor can reach. Only a local-mode session without
    the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder
    if sc.master.startswith("local"):
        # a single-machine session has no cluster folder; its own disk is shared by all tasks
        folder = tempfile.mkdtemp(prefix="erpweave-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of one job."""
    return os.path.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
