"""Session settings and shared storage locations.

Every job runs with the session time zone set to UTC so that instants parsed
from ISO text and the hour, weekday and month read from them mean the same on
every executor. Jobs that cut lineage or write intermediate tables do so under
the folder named by ``spark.checkpoint.dir``: on a cluster that must be a shared
file system, so it is read from the session and never invented there.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python functions can be imported there."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="closecast-package-"), "closecast.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    ship_package(spark)
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated JSON keys counts
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without either gets a private temporary
    folder, because there the driver and the executors share one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="closecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    return f"{root}/closecast-work/{name}-{uuid.uuid4().hex[:12]}"


def source_path(spark: SparkSession, name: str, source: str) -> str:
    """The path that a job keeps for one source, so that a later run overwrites or continues what it finds there."""
    return f"{checkpoint_root(spark)}/closecast-work/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage: write the rows once to the shared folder and read them back from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a text document stands at ``path``; one whose writing was cut off does not count."""
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
