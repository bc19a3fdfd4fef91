"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that cut lineage or keep recoverable state need a folder every executor
can reach.  That folder is ``spark.checkpoint.dir``: it is read from the
session, never invented on a cluster.  Only a local-mode session without the
setting (a test or a laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Operators that run Python in tasks (line numbering, file writers, store
    writers) then work even where executors do not have the package
    installed.  Safe to call many times.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if not getattr(package, "_shipped_by_value", False):
        cloudpickle.register_pickle_by_value(package)
        package._shipped_by_value = True


def build_session(master: str | None = None, app_name: str = "tallyline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Master and number of shuffle partitions stay as ``spark-submit`` or the
    cluster set them, unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    When neither is set and the master is local, a fresh temporary folder is
    set and returned; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tallyline-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyline-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = ""):
    """Compute ``df`` once into a reliable checkpoint under the shared checkpoint folder.

    Cuts the lineage and survives the loss of any executor.  The frame is
    cached while the checkpoint is written (an RDD checkpoint otherwise runs
    its input a second time), and the checkpoint files are removed by Spark
    once nothing refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-mode helpers can use the OS path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or path.startswith("/") or "://" not in path and os.path.isabs(path)
