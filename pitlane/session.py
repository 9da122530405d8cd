"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pitlane", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def separate_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with the same settings.

    For jobs that use ``Observation``: once a session has one, MLlib models can no longer be applied in it, as Spark
    then fails to serialize the session.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="pitlane-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for driver-side file access."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop's path and its file system, which a path without a scheme takes from the session as Spark does."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; an absent folder has none."""
    found, fs = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(found)) if fs.exists(found) else []


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (the stateful streaming operators)
    need it there. The package is zipped in memory, written once per
    application into the shared working folder and added with
    ``addPyFile``, which every executor fetches. An application that
    already ships it (``--py-files``) loses nothing by this.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{scratch_path(spark, 'library')}/pitlane.zip"
    if is_local_fs(target):
        os.makedirs(os.path.dirname(local_path(target)), exist_ok=True)
        with open(local_path(target), "wb") as fh:
            fh.write(buf.getvalue())
    else:
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath)
        out.write(bytearray(buf.getvalue()))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
