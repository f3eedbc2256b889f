"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition sizes at run time, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "corater",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every session.

    On a cluster it must be set to shared storage.  Only a local session with no
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Spark adds a folder of its own for each session
        root = re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$", "", sc.getCheckpointDir())
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="corater-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str, source: str = "", fresh: bool = False) -> str:
    """A folder for a job's stage tables under the checkpoint root; Spark creates it when it writes.

    The same job over the same ``source`` has the same folder in every session; with ``fresh`` a
    new, never-used folder is returned.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/corater/{job}"
    if source:
        path = f"{path}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
    return f"{path}/{uuid.uuid4().hex}" if fresh else path
