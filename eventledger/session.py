"""Spark session helpers.

Jobs never create their own session on a cluster; they take the caller's.  ``local_session`` exists for
tests and small local runs, and ``ensure_checkpoint_dir`` resolves where lineage may be cut: the cluster's
``spark.checkpoint.dir`` when it is set, otherwise a fresh folder, for local runs only.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "eventledger") -> SparkSession:
    """Build (or reuse) a local session configured like the production defaults: AQE on, UTC, no UI."""
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_ROOT not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([_PACKAGE_ROOT] + paths)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of ``spark`` (for UDFs), once per application.

    Deployments that install the package on every node do not need this; it adds a zip of the package
    to the application's Python path otherwise.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    out_dir = tempfile.mkdtemp(prefix="eventledger-pkg-")
    archive = os.path.join(out_dir, "eventledger.zip")
    pkg = os.path.join(_PACKAGE_ROOT, "eventledger")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, _PACKAGE_ROOT))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for checkpoints and working tables.

    It is the configured ``spark.checkpoint.dir``, else the folder already set on the context.  A local session
    without either gets a private folder; a cluster must name one, since its machines don't share local folders.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="eventledger-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """URI of a fresh folder under the shared checkpoint location, for the working tables of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base if ':' in base else 'file://' + os.path.abspath(base)}/{name}-{uuid.uuid4().hex}"
