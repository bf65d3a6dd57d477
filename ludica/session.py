"""Session settings and the shared folder where jobs keep their tables.

Jobs store intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir``. When a session has none (a laptop, a test), a fresh
folder is made once per session and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_WORK_ROOTS: dict[str, str] = {}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None, app_name: str = "ludica", shuffle_partitions: int | None = None, checkpoint_dir: str | None = None
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ``checkpoint_dir`` names the shared folder for stored tables when the cluster sets none.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: ``spark.checkpoint.dir``, or on a local master a new one for each session.

    Raises on a cluster that names no folder, since executors can't see the driver's disk.
    """
    context = spark.sparkContext
    if context.applicationId not in _WORK_ROOTS:
        configured = context.getConf().get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = configured.rstrip("/") if configured else tempfile.mkdtemp(prefix="ludica-")
        if not configured:
            context.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _WORK_ROOTS[context.applicationId] = root
    return _WORK_ROOTS[context.applicationId]


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the shared folder."""
    root = work_root(spark)
    return "/".join([root, *parts])
