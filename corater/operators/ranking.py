"""Per-user ranking: top-k scores and ordered recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(scores: DataFrame, k: int = 2, group: str = "user_id", item: str = "item_id",
          score: str = "score") -> DataFrame:
    """Each group's ``k`` highest scores as ``rank`` 1..k, ties to the lower item id.

    ``row_number() <= k`` plans as a partial window group limit before the
    shuffle and a final one after it, so at most ``k`` rows per group and task
    cross the network, however many candidates a group has.
    """
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), item, score)


def recommendation_lists(ranked: DataFrame) -> DataFrame:
    """One row per user: ``items`` = (rank, item_id, score) structs in rank order."""
    return ranked.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("items")
    )
