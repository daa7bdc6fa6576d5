"""Spark session and shared-storage helpers.

Jobs read the shared folder for intermediate tables from the session (``spark.checkpoint.dir``,
set by the cluster). Only when it is unset, as in local runs and tests, a folder is created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app: str = "portwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE with skew-join splitting, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; creates a local one only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="portwise-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local filesystem path behind ``path`` when it is one (plain or ``file:`` URI)."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (for the few pandas-backed operators).

    On a cluster the package is installed on the executors like any dependency. In local mode the
    workers start from the driver's working folder, which need not contain the package, so it is
    zipped once into the checkpoint folder and added to the session's Python files.
    """
    if not spark.sparkContext.master.startswith("local"):
        return
    if spark.conf.get("portwise.shipped", "false") == "true":
        return
    root = local_path(checkpoint_root(spark))
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(root, f"portwise-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("portwise.shipped", "true")

