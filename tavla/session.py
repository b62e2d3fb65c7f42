"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar dates, and the last value winning when a
# JSON object repeats a key (the behaviour of ordinary JSON decoders).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a running session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed or staged table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream state.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
    points at shared storage. Only a local session may name none, as in a test run: a
    private folder is then created and registered as the checkpoint folder. On a
    cluster, where each machine would write to its own disk, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="tavla-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def set_aside(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` as Parquet in a new folder under the storage root, for steps that read it again.

    Unlike that of a checkpoint its size is known, so joins broadcast it where it is small,
    and each reader gets only the columns it uses.
    """
    location = fresh_location(frame.sparkSession, label)
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)
