"""Session helpers: sensible defaults for the panel workloads and a lineage-cutting checkpoint."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "alphaframe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the panel jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def job_root(spark: SparkSession) -> str:
    """The folder jobs write their own tables below: ``spark.checkpoint.dir`` when the cluster
    names one (also made the RDD checkpoint folder), else the session's warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_alphaframe"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the pandas UDF jobs).

    The package is zipped once per application and added with ``addPyFile``, which ships it
    to every executor. The zip is written to the job folder when that is a local or mounted
    path; when the job folder is a remote file system URI, the zip is built in a fresh folder
    on the driver, from where Spark's file server sends it out.
    """
    sc = spark.sparkContext
    marker = "alphaframe.shipped"
    if sc.getLocalProperty(marker) == "1" or getattr(sc, "_alphaframe_shipped", False):
        return
    import os
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = job_root(spark)
    if "://" in root and not root.startswith("file:"):
        import tempfile
        local = tempfile.mkdtemp(prefix="alphaframe-code-")
    else:
        target = f"{root}/_code/{sc.applicationId}"
        local = target[len("file:"):] if target.startswith("file:") else target
        os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "alphaframe.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._alphaframe_shipped = True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{job_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With ``spark.checkpoint.dir`` set this is a reliable checkpoint in that shared folder (lineage
    cut, survives executor loss); otherwise the rows are persisted to memory and disk, which
    Spark recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
