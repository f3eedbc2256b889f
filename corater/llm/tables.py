"""Stage tables in the cluster's shared folder, and reading a table's columns safely.

A stage table is a restart point: it outlives lost executors and is read back column by column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.session import checkpoint_root
from corater.sources.files import write_rows

def new_folder(spark: SparkSession, name: str) -> str:
    """A never-used path under ``spark.checkpoint.dir`` (Spark creates it when it writes)."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a Parquet stage table and continue from the stored rows.

    ``rows_per_file`` bounds the memory for tables whose rows are megabytes large.
    """
    return write_rows(df, new_folder(df.sparkSession, name), rows_per_file)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`settle`, for a ``with`` block at whose end the table is removed again."""
    spark = df.sparkSession
    folder = new_folder(spark, name)
    try:
        yield write_rows(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the named columns only, so that other columns cannot clash.

    Results are by document, so rows without a ``doc_id`` have none and are left out.
    """
    return docs.where("doc_id is not null").select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def join(large: DataFrame, other: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join of two sides that both grow with the corpus: shuffled and merged at any size.

    ``other`` should be a stage table, so that Spark can split the partitions of frequent keys.
    """
    return large.join(other.hint("merge"), on, how)


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``dropped``."""
    return join(docs, settle(dropped.select("doc_id"), name), "doc_id", "left_anti").select(docs.columns)
