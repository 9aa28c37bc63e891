"""Spark session and shared working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "clinicflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time, ANSI mode with ``try_*`` functions on raw input, adaptive execution
    (partition coalescing and skew-join splitting) and Arrow for pandas exchange.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    When neither is set and the session is local, a fresh private folder is created and
    registered; on a cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    sc_dir = sc.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc_dir:
        return sc_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="clinicflow-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    # Spark gives a local folder as "file:/folder".
    local = path.removeprefix("file:") if path.startswith("file:/") and "://" not in path else path
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
        return local
    return path


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the executors' Python workers.

    Operators that run Python inside tasks (``mapInPandas``, ``applyInPandas``) refer to
    functions of this package. When the package is not installed on the executors, it is
    zipped once per application and added with ``addPyFile``.
    """
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    fd, path = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
