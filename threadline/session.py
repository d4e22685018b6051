"""Session settings and the shared scratch location for job outputs.

Jobs that write (tables, text exports, quarantines, stream checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
a location every executor can reach. Only a local session without that
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "threadline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions and
    splits skewed ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a private temporary folder is created and registered as
    the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="threadline-")
    sc.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a scratch folder and read back, so that what reads it several times doesn't compute
    it each time."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
