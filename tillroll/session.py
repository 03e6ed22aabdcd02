"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Return a session with the settings the operators are tuned for.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    switches joins to broadcast when a side turns out small at run time and
    splits skewed join partitions (one customer can hold a large share of all
    rows).  Timestamps are read and written in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so
    written tables and streaming checkpoints survive the loss of any machine.
    Only when the session has none (a laptop or a test) is a fresh local
    folder made and registered as the context's checkpoint folder.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        registered = spark.sparkContext.getCheckpointDir()
        if registered:
            root = registered
        else:
            root = tempfile.mkdtemp(prefix="tillroll-")
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Version of the stored layout of job outputs and checkpoints.  Raise it when
# a job's stored format changes, so new runs never resume from old state.
STORAGE_LAYOUT = 3


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The stable output folder of one job over one source folder.

    Repeated runs of a job over the same source share it, so publishing
    replaces the earlier run's tables and incremental jobs resume from the
    runs they already recorded.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tillroll-jobs/layout-{STORAGE_LAYOUT}/{job}/{digest}"
