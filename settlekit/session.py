"""Spark session settings and the shared scratch location for written tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that TIMESTAMP_NTZ values never shift,
# ANSI so that decimal overflow and bad casts fail instead of turning into NULL,
# adaptive execution so that small sides are broadcast only after their
# runtime size is known and skewed shuffle partitions are split.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Of a key that an object repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


#: Used where the session names no checkpoint folder: a path on the cluster's default file system.
DEFAULT_CHECKPOINT_DIR = "/tmp/checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    A directory set with ``SparkContext.setCheckpointDir``, or the ``spark.checkpoint.dir``
    setting, which is then applied to the context so that ``DataFrame.checkpoint`` uses it
    too. If neither is set, it is ``DEFAULT_CHECKPOINT_DIR``.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None)
                            or spark.conf.get("spark.checkpoint.dir", None) or DEFAULT_CHECKPOINT_DIR)
    return sc.getCheckpointDir().rstrip("/")


_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which may not have it installed. Does so once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        folder = _shipped[sc.applicationId] = tempfile.TemporaryDirectory(prefix="settlekit-")
        sc.addPyFile(shutil.make_archive(f"{folder.name}/settlekit", "zip", package.parent, package.name))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/settlekit/{label}-{uuid.uuid4().hex[:12]}"
