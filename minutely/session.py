"""Session settings and shared folders used by the jobs.

Every job works in UTC. Jobs that write tables, checkpoints or topic folders
place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which all executors can reach. Only a local-mode
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so days, hours and key text are UTC.

    JSON objects may repeat a key, in which case the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    which is then recorded as its checkpoint folder. On a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(_LOCAL_DIR_CONF, None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep their checkpoints and tables there"
        )
    folder = tempfile.mkdtemp(prefix="minutely-")
    spark.conf.set(_LOCAL_DIR_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/minutely/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, name: str) -> str:
    """A folder for ``job`` that stays the same across runs with the same ``name``."""
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in name)
    return f"{shared_dir(spark)}/minutely/{job}/{safe}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For small intermediate tables that several branches of a job read: the
    input they come from is then scanned and parsed once, and the lineage is
    cut, so a lost executor does not recompute them from the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _filesystem(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    jvm_path, fs = _filesystem(spark, path)
    return bool(fs.exists(jvm_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    jvm_path, fs = _filesystem(spark, path)
    return bool(fs.getFileStatus(jvm_path).isDirectory())
