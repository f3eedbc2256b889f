"""Skew-safe equi-joins whose output grows faster than their input.

Pairing a user's items (a self-join on ``user_id``) and scaling matrix rows by
their raters (a join on ``item_id``) produce ``|left group| x |right group|``
rows per key.  Adaptive execution only sees input bytes, so a user with
thousands of items, or the blockbuster item with a tenth of all raters, would
produce its whole output in one task.  A *block join* splits each hot key into
a grid of ``left_splits x right_splits`` cells:

* a left row of key ``k`` goes to row block ``a = hash(left_id) % left_splits``
  and is copied to every column block ``b``;
* a right row goes to column block ``b = hash(right_id) % right_splits`` and is
  copied to every row block ``a``;
* the join runs on ``(k, a, b)``, so every (left, right) pair of ``k`` meets in
  exactly one cell and the output is exact.

Only hot keys are split; the table of their split factors is tiny and is
broadcast when its measured row count is under a bound, and joined by shuffle
otherwise.  The number of join partitions follows the *output* estimate rather
than the input bytes, and is given to ``repartition`` explicitly so that
adaptive coalescing cannot fold the whole product back into a few tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small side table that may be broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000
# Output rows one join cell (key, a, b) may produce before the key is split.
CELL_OUTPUT_BUDGET = 4_000_000
# Output rows aimed at per join partition.
PARTITION_OUTPUT_TARGET = 8_000_000


def attach_small(df: DataFrame, small: DataFrame, key, how: str = "left",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a side table that is usually small: broadcast only if its row count is checked.

    ``small`` is read twice, so it should come from a stored table.
    """
    if small.count() <= max_rows:
        return df.join(F.broadcast(small), key, how)
    return df.join(small, key, how)


def output_partitions(spark, estimated_rows: int, target: int = PARTITION_OUTPUT_TARGET) -> int:
    """Partitions for a join whose output is about ``estimated_rows`` rows (at least one per core)."""
    floor = spark.sparkContext.defaultParallelism
    return max(floor, math.ceil(max(estimated_rows, 1) / target))


def block_join(left: DataFrame, right: DataFrame, key: str, left_id: str | list[str], right_id: str,
               splits: DataFrame, partitions: int) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``key``, splitting hot keys into a grid.

    ``splits`` holds ``key, left_splits, right_splits`` for hot keys only; other
    keys use one cell.  The result has the columns of both sides (``key`` once).  ``left_id`` and
    ``right_id`` name what tells the rows of a key apart.
    """
    splits = splits.select(key, F.col("left_splits").alias("_ls"), F.col("right_splits").alias("_rs"))

    def prepare(df: DataFrame, own_id: str | list[str], own: str, other: str) -> DataFrame:
        df = attach_small(df, splits, key)
        df = df.withColumn("_ls", F.coalesce("_ls", F.lit(1))).withColumn("_rs", F.coalesce("_rs", F.lit(1)))
        own_splits = "_ls" if own == "_a" else "_rs"
        other_splits = "_rs" if own == "_a" else "_ls"
        df = df.withColumn(own, F.pmod(F.xxhash64(*([own_id] if isinstance(own_id, str) else own_id)), F.col(own_splits)))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_splits) - 1)))
        return df.drop("_ls", "_rs").repartition(partitions, key, "_a", "_b")

    lhs = prepare(left, left_id, "_a", "_b")
    rhs = prepare(right, right_id, "_b", "_a")
    return lhs.join(rhs, [key, "_a", "_b"]).drop("_a", "_b")
