"""Spark session defaults and the shared work folder.

Jobs that write (exports, saved runs, landed uploads, streaming state) put
their output under a folder derived from ``spark.checkpoint.dir``, which on
a cluster names shared storage that survives the loss of an executor.  A
local session without that setting gets a fresh temporary folder; a
cluster session without it is refused, because a machine-local folder
would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before "
        "running jobs that write or checkpoint"
    )


def _checkpoint_root(spark: SparkSession) -> str:
    """The folder named by the setting, without the per-application subfolder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or checkpoint_dir(spark)


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    With ``fresh`` a unique leaf is added so that two runs never share (or
    overwrite) each other's files.
    """
    checkpoint_dir(spark)
    path = _checkpoint_root(spark).rstrip("/") + "/shelfcast"
    for part in parts:
        path += "/" + part
    if fresh:
        path += "/" + uuid.uuid4().hex[:12]
    return path


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds written data; a missing folder or one left by a stopped write has none.

    Storage errors are raised, so a passing failure is never taken for an
    empty table.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/[^_.]*")
    found = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files)
    return found is not None and len(found) > 0


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on executors (the Holt fit, file decoding)
    call this; it zips the package and adds it with ``addPyFile``, the
    standard way to distribute Python code to a cluster.
    """
    sc = spark.sparkContext
    key = id(sc._jsc) if sc._jsc is not None else 0
    if key in _SHIPPED:
        return
    import shelfcast
    import zipfile

    root = os.path.dirname(os.path.abspath(shelfcast.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="shelfcast-py-"), "shelfcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
