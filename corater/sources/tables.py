"""Reading the project's Parquet tables by name from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_EVENT_COLUMNS = ["event_id", "user_id", "item_id", "rating", "event_time", "ingest_time", "source"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """``root/name.parquet``, optionally projected so the scan reads only those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
