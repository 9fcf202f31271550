"""Session helpers: building a session, locating the shared work folder and
shipping this package to Python workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "lodestone.pyfiles.shipped"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "lodestone", conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and the UI off.

    On a cluster pass the master of the cluster manager; ``shuffle_partitions``
    is the starting point that adaptive execution coalesces at run time.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when neither is set, as in a local test, a new folder is
    made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        path = tempfile.mkdtemp(prefix="lodestone-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``lodestone`` importable in Python workers (for the pandas UDFs).

    The package is zipped on the driver once per application and added with
    ``addPyFile``; Spark copies it to every executor. Where the package is
    already installed on the executors (or passed with ``--py-files``), set
    ``spark.lodestone.shipPackage=false`` to skip this.
    """
    sc = spark.sparkContext
    if spark.conf.get("spark.lodestone.shipPackage", "true").lower() == "false":
        return
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_lodestone_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target_dir = tempfile.mkdtemp(prefix="lodestone-pyfiles-")
    target = os.path.join(target_dir, f"lodestone-{uuid.uuid4().hex[:8]}.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    sc._lodestone_shipped = True
