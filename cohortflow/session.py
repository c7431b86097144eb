"""Spark session settings and shared work folders.

Every job in this package is a plain DataFrame plan, so the only session
settings that matter for correctness are the UTC time zone (arrival days and
hours are UTC) and ANSI mode (bad casts fail loudly instead of turning into
NULLs that would silently change memberships). The rest are sizing knobs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cohortflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions, so
    erring high is cheap).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Skip capturing the Python call site on every Column call: the rule
        # compiler builds many expressions, and each capture costs several
        # round trips to the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cohortflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_folder_name(name: str) -> str:
    """A folder name that no other run uses."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, unique folder under the checkpoint root for one run of a job.

    The folder is made by whatever writes to it first.
    """
    return f"{checkpoint_root(spark)}/{new_folder_name(name)}"
