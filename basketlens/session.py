"""Session helpers: a local session for development, and the shared work folder for jobs
that must write (streams, checkpoints, written tables)."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(app: str = "basketlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local development session: UI off, adaptive execution on, UTC session zone."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a machine-local folder would not survive a lost executor).
    Only a local-mode session without the setting gets a fresh temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        d = tempfile.mkdtemp(prefix="basketlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module=None) -> None:
    """Make a Python package importable on executors.

    Arrow tasks (``mapInPandas``, ``applyInArrow``) call code of this package; on a cluster the
    executors only see it once it has been shipped. The zip is built in a temporary file of the
    driver, from where Spark serves it to every executor. Done once per application and package.
    """
    if module is None:
        import basketlens as module
    pkg_dir = os.path.dirname(os.path.abspath(module.__file__))
    key = (spark.sparkContext.applicationId, pkg_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(pkg_dir)
    path = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), f"{name}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
