"""From raw rating rows to current preferences and user vectors.

Working forms (all flat DataFrames):

* **ratings** ``user_id, item_id, rating[, order columns]`` - keys may repeat;
* **latest** ``user_id, item_id, rating`` - one current rating per pair, zero kept;
* **prefs** ``user_id, item_id, rating`` - latest ratings without zeros.

Which repeated rating wins is decided by an ordering column (``event_time`` for
the typed feed, ``seq`` for delimited files), ties going to the greater rating.
It is computed as ``max(struct(order, rating))`` per pair: a sort-based
aggregate with a map-side partial step, so a pair repeated millions of times is
reduced before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.sources.files import cut_lineage


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is a number: null and NaN ratings are dropped."""
    return ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id.

    Re-delivered events repeat the whole row, so a distinct over the columns is
    a distinct over event ids; unlike ``dropDuplicates`` it plans as a hash
    aggregate with a partial step, so a hot group of copies is collapsed on the
    map side.
    """
    return events.distinct()


def feed_ratings(events: DataFrame) -> DataFrame:
    """The usable typed feed: one row per event id, null and NaN ratings dropped."""
    cols = ["event_id", "user_id", "item_id", "rating", "event_time"]
    return usable_ratings(dedupe_events(events.select(*cols)))


def latest_ratings(ratings: DataFrame, order: str = "event_time", keep_order: bool = False) -> DataFrame:
    """One rating per (user, item): the row with the greatest ``order`` value wins.

    Ties (and null order values, which sort lowest) go to the greater rating.
    A later zero overwrites an earlier rating.  Copies of a row never change the
    result, so the typed feed needs no de-duplication first.
    """
    best = F.max(F.struct(F.col(order).alias("o"), F.col("rating").alias("r"))).alias("best")
    out = ratings.groupBy("user_id", "item_id").agg(best)
    cols = [F.col("user_id"), F.col("item_id"), F.col("best.r").alias("rating")]
    if keep_order:
        cols.append(F.col("best.o").alias(order))
    return out.select(*cols)


def drop_zeros(df: DataFrame, column: str = "rating") -> DataFrame:
    """Zero means absent: zero ratings form no pairs and zero scores are not ranked."""
    return df.where(F.col(column) != 0)


def nonzero_prefs(ratings: DataFrame, order: str = "event_time") -> DataFrame:
    """Current non-zero preferences ``user_id, item_id, rating``.

    The zero filter runs after the latest rating is chosen: a later withdrawal
    must erase an earlier rating, so it cannot be pushed below the aggregate.
    """
    return drop_zeros(latest_ratings(ratings, order))


def greatest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, item) when rows carry no order: the greatest wins."""
    return ratings.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def _sorted_entries(key: str, value: str, name: str) -> Column:
    entries = F.collect_list(F.struct(F.col(key), F.col(value)))
    return F.array_sort(entries).alias(name)


def user_vectors(latest: DataFrame) -> DataFrame:
    """One sparse vector per user: ``prefs`` = (item_id, rating) sorted by item.

    Zeros are left out; a user whose latest ratings are all zero gets an empty
    list.  A vector is one row, so it holds all of a user's current items.
    """
    entry = F.when(F.col("rating") != 0, F.struct("item_id", "rating"))
    return latest.groupBy("user_id").agg(
        F.array_sort(F.collect_list(entry)).alias("prefs")
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """Every rating of each user, repeats and zeros kept, sorted by item then rating."""
    return ratings.groupBy("user_id").agg(_sorted_entries("item_id", "rating", "history"))


def split_user_vectors(vectors: DataFrame) -> DataFrame:
    """One ``user_id, item_id, rating`` row per non-zero vector entry."""
    entries = vectors.select("user_id", F.explode("prefs").alias("p"))
    return drop_zeros(entries.select("user_id", "p.item_id", "p.rating"))


def dense_core(prefs: DataFrame, least: int = 5) -> DataFrame:
    """The largest part of ``prefs`` in which every user and every item has at least ``least`` of them.

    Users and items with fewer are removed in turn until none is left to remove; the result may be empty.
    """
    kept = cut_lineage(prefs)
    before, left = -1, kept.count()
    while left != before:
        for key in ("user_id", "item_id"):
            enough = kept.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= least).select(key)
            kept = kept.join(enough, key, "left_semi")
        kept = cut_lineage(kept.select(prefs.columns))
        before, left = left, kept.count()
    return kept
