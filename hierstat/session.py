"""Session-level settings: where durable intermediate tables go."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_shipped: set[str] = set()
_ship_lock = threading.Lock()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private temporary folder.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="hierstat-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "checkpoints"))
    ship_package(spark)
    return configured


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    The archive is built beside the driver, which serves it to the executors, so the work folder may be in any store.
    """
    app = spark.sparkContext.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="hierstat-")), "hierstat.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql", ".txt")):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.join("hierstat", os.path.relpath(full, root)))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def new_dir(spark: SparkSession, name: str) -> str:
    """A new folder for tables that a run writes without being told where."""
    return run_dir(spark, name, uuid.uuid4().hex)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work dir that is private to this application."""
    app = spark.sparkContext.applicationId
    return os.path.join(work_dir(spark), "runs", app, *parts)


def files_key(spark: SparkSession, path: str) -> str:
    """Key of a table's files as they are now: it changes when a file is added, removed or written anew."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
