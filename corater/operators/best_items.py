"""Each user's best items without the whole co-occurrence matrix.

``C(i, j)`` is at most the number of users who prefer ``i``, and of those who prefer ``j``.  So no item with
``d`` raters or fewer can score more than ``sum_i |r(u,i)| min(raters(i), d)`` for a user.  The matrix is therefore
counted a block of columns at a time, the most rated items first, and only for users whose k best items are still
open: for most of them that is the first block.  The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators import block_product
from corater.operators.cooccurrence import cooccurrence, cooccurrence_columns
from corater.operators.ranking import top_k
from corater.operators.scoring import exclude_rated_items, join_cooccurrence, top_scores
from corater.operators.skew import attach_small
from corater.session import work_folder
from corater.sources.files import cut_lineage, write_rows

# Items in the first blocks of columns; all others are in the last one.
BLOCK_ENDS = (64, 1024)
# Pairs of one user's items up to which the matrix is counted as a whole.
WHOLE_PAIRS = 20_000_000
# Preferences aimed at per task where all columns of a block are scored in one.
NARROW_PREFS = 250_000
# Places of the grid, one per user and column, that take as long as one product of a join.
PLACES_PER_PRODUCT = 20


def column_blocks(raters: DataFrame, ends: tuple[int, ...] = BLOCK_ENDS) -> list[int]:
    """Least number of raters of the items in each block of columns, the most rated items first.

    ``raters`` has ``item_id, raters``.  Items with equally many raters are in the same block.  Only the number of items
    for each number of raters is collected, which grows with the square root of the preferences.
    """
    sizes = raters.groupBy("raters").count().orderBy(F.desc("raters")).collect()
    bounds, items, ends = [], 0, list(ends)
    for n, size in sizes[:-1]:
        items += size
        if ends and items >= ends[0]:
            bounds.append(n)
            ends = [e for e in ends if e > items]
    return bounds + [n for n, _ in sizes[-1:]]


def narrow_scores(prefs: DataFrame, cells: DataFrame, k: int, exclude_rated: bool = False) -> DataFrame:
    """``user_id, item_id, score``: each user's k best of a few columns, for very many users.

    Users are dealt out to tasks, and each task gets the rows of the items that its users prefer.  With few columns
    rows are short, so this copies less than spreading the columns would.
    """
    parts = max(prefs.sparkSession.sparkContext.defaultParallelism, math.ceil(prefs.count() / NARROW_PREFS))
    dealt = prefs.withColumn("p", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    packed = cells.groupBy("item_id").agg(
        F.collect_list("other_item_id").alias("others"), F.collect_list(F.col("count").cast("int")).alias("counts"))
    rows = dealt.select("p", "item_id").distinct().join(packed, "item_id").select("p", "item_id", "others", "counts")

    def by_task(side: DataFrame):
        # fresh column identities: both sides descend from the same preferences
        fresh = side.select(*(F.col(c).alias(c) for c in side.columns))
        return fresh.repartitionById(parts, F.col("p")).groupBy("p")

    kernel = block_product.kernel(block_product.packed_scores, k, exclude_rated)
    return by_task(dealt).cogroup(by_task(rows)).applyInPandas(kernel, block_product.OUT_SCHEMA).select("user_id", "item_id", "score")


def open_prefs(best: DataFrame, prefs: DataFrame, raters: DataFrame, most: int, k: int) -> DataFrame:
    """``prefs`` of the users for whom an item with ``most`` raters or fewer could still be among the k best."""
    reach = prefs.join(raters, "item_id").groupBy("user_id").agg(
        F.sum(F.abs("rating") * F.least("raters", F.lit(most))).alias("reach"))
    # sums of doubles are exact to far more than nine digits
    settled = best.where(F.col("rank") == k).join(reach, "user_id").where(F.col("reach") * (1 + 1e-9) < F.col("score"))
    return prefs.join(settled.select("user_id"), "user_id", "left_anti")


def later_scores(prefs: DataFrame, cells: DataFrame, k: int, exclude_rated: bool = False) -> DataFrame:
    """``user_id, rank, item_id, score``: the k best of many columns, for users who are still open.

    They mostly prefer a few rare items, which have cells in few of the columns.  Then the products are summed by a join;
    the grid has a place for every user and column, and is for users who reach a good part of them.
    """
    lengths = cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("cells"))
    products = prefs.join(lengths, "item_id").agg(F.sum("cells")).first()[0] or 0
    places = prefs.select("user_id").distinct().count() * cells.select("other_item_id").distinct().count()
    if products * PLACES_PER_PRODUCT > places:
        return top_scores(prefs, cells, k, exclude_rated, head=0)
    scores = join_cooccurrence(prefs.select("user_id", "item_id", "rating"), cells).groupBy(
        "user_id", F.col("other_item_id").alias("item_id")).agg(F.sum(F.col("rating") * F.col("count")).alias("score")).where("score != 0")
    return top_k(exclude_rated_items(scores, prefs) if exclude_rated else scores, k)


def best_items(prefs: DataFrame, k: int = 2, exclude_rated: bool = False, among: DataFrame | None = None,
               matrix: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k best non-zero ``S(u,j) = sum_i r(u,i) C(i,j)``.

    ``prefs`` holds stored ``user_id, item_id, rating``, one per user and item; ties go to the lower item.
    With ``among``, a stored table with distinct ``item_id``, no other items are candidates.  Where users have few
    pairs of items, all candidates' columns are counted at once.  ``matrix`` is the stored co-occurrence matrix of these
    very preferences, if there is one; its cells are then read instead of counted.
    """
    def columns_of(items: DataFrame, *rows: DataFrame) -> DataFrame:
        if matrix is None:
            return cooccurrence_columns(prefs, items, *rows)
        cells = attach_small(matrix, items.select(F.col("item_id").alias("other_item_id")), "other_item_id", "left_semi")
        return attach_small(cells, rows[0], "item_id", "left_semi") if rows else cells

    spark = prefs.sparkSession
    n = F.count(F.lit(1)).alias("n")
    if (prefs.groupBy("user_id").agg(n).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) <= WHOLE_PAIRS:
        if among is None:
            cells = cooccurrence(prefs, store=True) if matrix is None else matrix
        else:
            cells = cut_lineage(columns_of(among))
        return top_scores(prefs, cells, k, exclude_rated, head=0)
    raters = cut_lineage(prefs.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")))
    candidates = raters if among is None else cut_lineage(raters.join(among, "item_id", "left_semi"))
    # without candidates, the first block is empty
    first, *others = column_blocks(candidates) or [1]
    cells = write_rows(columns_of(candidates.where(F.col("raters") >= first)), work_folder(spark, "columns", fresh=True))
    # written, so that the copied matrix rows leave the disk
    best = write_rows(top_k(narrow_scores(prefs, cells, k, exclude_rated), k), work_folder(spark, "best", fresh=True))
    left, above = prefs, first
    for least in others:
        left = cut_lineage(open_prefs(best, left, raters, above - 1, k))
        columns = candidates.where((F.col("raters") >= least) & (F.col("raters") < above))
        rows = cut_lineage(left.select("item_id").distinct())
        cells = write_rows(columns_of(columns, rows), work_folder(spark, "columns", fresh=True))
        found = later_scores(left, cells, k, exclude_rated)
        best = write_rows(top_k(best.unionByName(found).drop("rank"), k), work_folder(spark, "best", fresh=True))
        above = least
    return best
