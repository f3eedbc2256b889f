"""Stage tables and text outputs.

Stage tables are Parquet (zstd), written version by version and read back, so a
later stage starts from stored rows instead of the whole lineage - a restart
point that survives lost executors.  Text outputs are one line per row,
uncompressed.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession


def version_path(path: str, number: int) -> str:
    """Folder of one version of the stage table at ``path``; a greater number is a newer version."""
    return f"{path.rstrip('/')}/version-{number:020d}"


# Versions of each stage table that this process has written and not yet removed, oldest first.
_written: dict[str, list[str]] = defaultdict(list)
# Complete versions of a stage table that stay: the new one, and the one that may still be read.
KEPT_VERSIONS = 2


def materialize(df: DataFrame, path: str, keep: int = KEPT_VERSIONS) -> DataFrame:
    """Save ``df`` as the new version of the stage table at ``path`` and continue from the saved rows.

    Each version has a folder of its own, so earlier ones stay readable, and a job that fails leaves
    them all in place.  Once the new version is complete, those that this process wrote before the
    last ``keep`` are removed.  Versions from other processes are never touched.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version = version_path(path, time.time_ns())
    df.write.option("compression", "zstd").parquet(version)
    own = _written[path]
    own.append(version)
    while len(own) > max(keep, 1):
        old = spark._jvm.org.apache.hadoop.fs.Path(own[0])
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        own.pop(0)
    return spark.read.parquet(version)


def read_stage(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the stage table at ``path``; None where there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    done = [v for v in (str(f.getPath()) for f in found)
            if "/version-" in v and files.exists(spark._jvm.org.apache.hadoop.fs.Path(v + "/_SUCCESS"))]
    return spark.read.parquet(max(done)) if done else None


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_rows(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and continue from the stored rows.

    Once the rows are written, nothing needs the shuffles that led to them, so Spark removes their files.
    ``rows_per_file`` is for very large rows: Spark's Parquet writer buffers a hundred rows and its reader
    decodes thousands at once, but neither goes beyond a file.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "line", replace: bool = True) -> None:
    """One uncompressed text line per row.

    With ``replace`` an existing output folder is replaced; without it the write
    refuses to run when the folder already exists.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.select(column).write.mode(mode).option("compression", "none").text(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder and continue from it."""
    from corater.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
