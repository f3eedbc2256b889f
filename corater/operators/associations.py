"""Items that go together in threes, by growing item sets that enough users share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.cooccurrence import item_pairs
from corater.sources.files import cut_lineage


def association_rules(prefs: DataFrame, percent: int = 2) -> DataFrame:
    """``item_a, item_b, item_c, users, confidence, lift``: who prefers a and b also prefers c.

    ``prefs`` has one row per user and item.  Only threes that at least ``percent`` percent of the users
    prefer together count.  All their items and pairs are at least as frequent, so rarer ones are
    dropped before the next larger sets are made.  Each three gives a rule for each of its items as ``item_c``.
    """
    prefs = cut_lineage(prefs.select("user_id", "item_id"))
    users = prefs.select("user_id").distinct().count()
    enough = F.col("users") * 100 >= users * percent
    count = F.count("*").alias("users")

    items = cut_lineage(prefs.groupBy("item_id").agg(count).where(enough))
    frequent = cut_lineage(prefs.join(items.select("item_id"), "item_id"))
    made = item_pairs(frequent).where("item_id < other_item_id").select("user_id", F.col("item_id").alias("x"),
                                                                         F.col("other_item_id").alias("y"))
    made = cut_lineage(made)
    pairs = cut_lineage(made.groupBy("x", "y").agg(count).where(enough))
    kept = cut_lineage(made.join(pairs.select("x", "y"), ["x", "y"]))
    # two pairs of one user with the same first item, whose others are a frequent pair as well
    threes = kept.join(kept.withColumnRenamed("y", "z"), ["user_id", "x"]).where("y < z")
    threes = threes.join(pairs.select(F.col("x").alias("y"), F.col("y").alias("z")), ["y", "z"])
    threes = threes.groupBy("x", "y", "z").agg(count).where(enough)

    roles = F.array(*(F.struct(*(F.col(c).alias(name) for c, name in zip(order, ("item_a", "item_b", "item_c"))))
                      for order in ("xyz", "xzy", "yzx")))
    rules = threes.select(F.explode(roles).alias("rule"), "users").select("rule.*", "users")
    both = pairs.select(F.col("x").alias("item_a"), F.col("y").alias("item_b"), F.col("users").alias("both"))
    third = items.select(F.col("item_id").alias("item_c"), F.col("users").alias("third"))
    return rules.join(both, ["item_a", "item_b"]).join(third, "item_c").select(
        "item_a", "item_b", "item_c", "users", (F.col("users") / F.col("both")).alias("confidence"),
        (F.col("users") / F.col("both") / (F.col("third") / F.lit(users))).alias("lift"))
