"""Session helpers: shipping the package to executors and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; callers apply them when they build a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_SHIPPED = "cohortscan.shipped"
_SCRATCH = "cohortscan.scratch.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors reach.

    This is the session's ``spark.checkpoint.dir``.  Only a local session,
    whose driver and executors are one machine, may run without it: it gets a
    fresh temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_SCRATCH, None)
    if folder is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="cohortscan-scratch-")
        spark.conf.set(_SCRATCH, folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read from there.

    This cuts the lineage: later steps read only the columns they need, and
    lost executors cost no recomputation.
    """
    path = f"{shared_folder(df.sparkSession)}/cohortscan-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship(spark: SparkSession) -> None:
    """Make ``cohortscan`` importable on executors (for pandas UDFs) once per session.

    The package folder is zipped into a fresh temporary folder on the driver
    and handed to ``SparkContext.addPyFile``, which distributes it with the
    job.  Deployments that already pass the package with ``--py-files`` or
    install it on every node can skip this.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cohortscan-")
    archive = os.path.join(folder, "cohortscan.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED, "true")
