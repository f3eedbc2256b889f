"""Mergeable sketches for cheap per-group statistics.

Both are partial aggregates: each task builds a small sketch per group and only
sketches cross the shuffle, so a group holding a third of all rows costs one
sketch per task rather than one task holding the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the theta sketch's nominal entries: exact up to 4096 distinct values,
# about 1.6% relative standard error above that.
THETA_LG_ENTRIES = 12
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def distinct_estimate(df: DataFrame, group: str, value: str, name: str = "estimate",
                      lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """``group, name``: estimated distinct ``value`` count per group (theta sketch).

    Repeated values never raise the estimate; small groups are counted exactly.
    """
    sketch = F.theta_sketch_agg(F.col(value), lg_entries)
    out = df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("double").alias(name))
    return out


def quantiles(df: DataFrame, group: str, value: str, probs: list[float],
              names: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``group, n, names...``: exact row count and approximate quantiles per group.

    Each quantile is a value of the group whose rank is within ``n / accuracy``
    of ``ceil(p * n)``; groups smaller than ``accuracy`` get exact ranks.
    """
    q = F.percentile_approx(F.col(value), probs, accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
